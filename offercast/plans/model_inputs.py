"""Prepare feature tables for model training and scoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from offercast.functions.conditions import any_of
from offercast.operators.cleaning import conform_features
from offercast.operators.imputation import FillValues, impute_nulls, compute_fill_values
from offercast.plans.feature_tables import History, training_table
from offercast.schemas import (
    LABEL,
    OFFER_FEATURES,
    ROW_IDS,
    FeatureSpec,
    require_columns,
)
from offercast.sources.folders import staged

# Placeholder for null categorical values in the training data.
MISSING_CATEGORY = "None"


def model_frame(df: DataFrame, spec: FeatureSpec = OFFER_FEATURES) -> DataFrame:
    """Return training rows with a label of 0 or 1. Rows with missing numeric features are dropped, not imputed."""
    require_columns(df, ["panel_key", "period"])
    valid_df = _select_labelled_rows(df, spec).filter(
        ~any_of(_exclusion_conditions(spec).values())
    )
    imputed_df = impute_nulls(
        valid_df, dict.fromkeys(spec.categorical, MISSING_CATEGORY)
    )
    return imputed_df.select("panel_key", "period", *spec.features, LABEL)


def excluded_rows_report(
    df: DataFrame, spec: FeatureSpec = OFFER_FEATURES
) -> DataFrame:
    """Count the rows that `model_frame` excludes because of each column. The `any` row holds the total."""
    conditions = _exclusion_conditions(spec)
    counts = {
        name: count_if(cond)
        for name, cond in ({"any": any_of(conditions.values())} | conditions).items()
    }
    totals_df = _select_labelled_rows(df, spec).agg(
        F.count("*").alias("table_rows"),
        *(count.alias(name) for name, count in counts.items()),
    )
    return totals_df.unpivot(
        "table_rows", list(counts), "column_name", "rows_set_aside"
    )


def fit_fill_values(df: DataFrame, spec: FeatureSpec = OFFER_FEATURES) -> FillValues:
    """Compute fill values from a materialized feature table. Raise `ValueError` if a feature is entirely null."""
    fill_values = compute_fill_values(conform_features(df, spec), spec)
    if null_features := [name for name in spec.features if name not in fill_values]:
        raise ValueError(f"no value to fill gaps with in: {', '.join(null_features)}")
    return fill_values


def fit_training_fill_values(
    spine_df: DataFrame, history: History, spec: FeatureSpec = OFFER_FEATURES
) -> FillValues:
    """Compute fill values from all rows of the training table, regardless of label."""
    with staged(
        training_table(spine_df, history).select(*spec.features)
    ) as features_df:
        return fit_fill_values(features_df, spec)


def filled_batch(
    df: DataFrame,
    fill_values: FillValues | None = None,
    spec: FeatureSpec = OFFER_FEATURES,
) -> DataFrame:
    """Return the ids and imputed features of a scoring table.

    If `fill_values` is omitted, it is computed from the batch, so a row's score depends on the other rows.
    """
    require_columns(df, ROW_IDS)
    features_df = conform_features(df, spec).select(*ROW_IDS, *spec.features)
    if fill_values is None:
        fill_values = {} if df.isEmpty() else fit_fill_values(df, spec)
    return impute_nulls(features_df, fill_values)


def bad_label() -> Column:
    return col(LABEL).isNull() | ~col(LABEL).isin(0, 1)


def _select_labelled_rows(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    require_columns(df, [*spec.features, LABEL])
    return conform_features(df, spec)


def _exclusion_conditions(spec: FeatureSpec) -> dict[str, Column]:
    return {LABEL: bad_label()} | {name: col(name).isNull() for name in spec.numeric}
