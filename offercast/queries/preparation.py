"""Preprocessing queries: imputation, splitting, scaling, encoding and feature selection."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, count_if

from offercast.functions.conditions import count_true
from offercast.ml.encoding import (
    feature_array,
    fit_scaling,
    fit_vocabularies,
    indicator_array,
)
from offercast.ml.selection import MAX_FEATURES, select_columns
from offercast.operators import sampling
from offercast.operators.cleaning import null_non_finite
from offercast.operators.combining import union_tables
from offercast.operators.imputation import impute_nulls, compute_fill_values
from offercast.plans import model_inputs
from offercast.plans.feature_reports import column_ranking, column_variances
from offercast.queries.portfolio import Portfolio
from offercast.schemas import LABEL, OFFER_FEATURES, SOURCE_SCHEMAS, FeatureSpec
from offercast.session import run_concurrently
from offercast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def model_frame(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the valid training rows, cast and cleaned, and report counts of the excluded rows."""
    warehouse = warehouse or Warehouse.fresh(spark)
    train_df = warehouse.replace(
        "training_table", Portfolio(spark, data_dir).training_table()
    )
    report_df = warehouse.replace(
        "rows_set_aside", model_inputs.excluded_rows_report(train_df)
    )
    log.info(
        "rows set aside, by column: %s",
        dict(report_df.select("column_name", "rows_set_aside").collect()),
    )
    return model_inputs.model_frame(train_df)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing payment amounts with the exact median of each column."""
    spec = FeatureSpec(numeric=("installment", "paid"))
    df = Portfolio(spark, data_dir)["payments"].select(
        "customer_id", "obligation_id", "cutoff", *spec.features
    )
    return _impute(null_non_finite(df), spec)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical values in the snapshots with the mode of each column."""
    spec = FeatureSpec(categorical=("customer_type", "segment", "subsegment"))
    return _impute(
        Portfolio(spark, data_dir)["customer_snapshots"].select(
            "snapshot_id", *spec.features
        ),
        spec,
    )


def percent_sample(
    spark: SparkSession, data_dir: str, percents: tuple[int, ...] = (10, 50)
) -> DataFrame:
    """Count each customer's rows across all five sources, in total and at each sampling percentage."""
    portfolio = Portfolio(spark, data_dir)
    customer_ids_df = union_tables(
        portfolio[name].select("customer_id") for name in SOURCE_SCHEMAS
    ).dropna()
    sample_counts = [
        count_if(sampling.in_sample(["customer_id"], p)).alias(f"rows_at_{p}")
        for p in percents
    ]
    return customer_ids_df.groupBy("customer_id").agg(
        count("*").alias("total_rows"), *sample_counts
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the labelled rows in the deterministic 20% holdout set used to compare models."""
    labelled_df = Portfolio(spark, data_dir).model_frame()
    return sampling.holdout_split(
        labelled_df.select("panel_key", "period", LABEL), ["panel_key"]
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled row to one of five cross-validation folds, stratified by label."""
    train_df = Portfolio(spark, data_dir).stored_model_frame()
    return sampling.assign_stratified_folds(train_df, LABEL).select(
        "panel_key", LABEL, "fold"
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the numeric features of the labelled rows to zero mean and unit population variance."""
    train_df = Portfolio(spark, data_dir).stored_model_frame()
    scaling = fit_scaling(train_df, OFFER_FEATURES.numeric)
    return train_df.select(
        "panel_key", *(column.scaled().alias(column.name) for column in scaling)
    )


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the scoring batch's categorical features using the training vocabularies."""
    data = Portfolio(spark, data_dir)
    categorical = OFFER_FEATURES.categorical
    categorical_spec = FeatureSpec((), categorical)
    batch_df, vocabularies = run_concurrently(
        spark,
        [
            lambda: data.filled_batch(categorical_spec),
            lambda: fit_vocabularies(data.model_frame(), categorical),
        ],
    )
    return batch_df.select(
        "panel_key", *categorical, indicator_array(vocabularies).alias("indicators")
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the full training matrix: scaled numeric features followed by one-hot encoded categories."""
    train_df = Portfolio(spark, data_dir).stored_model_frame()
    scaled = feature_array(fit_scaling(train_df, OFFER_FEATURES.numeric))
    indicators = indicator_array(fit_vocabularies(train_df, OFFER_FEATURES.categorical))
    return train_df.select(
        "panel_key",
        LABEL,
        concat(scaled, indicators.cast("array<double>")).alias("features"),
    )


def drop_constant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify zero-variance encoded features across all labelled rows and within each segment."""
    return column_variances(
        Portfolio(spark, data_dir).model_frame(), OFFER_FEATURES, "segment"
    )


def anova_top_k(spark: SparkSession, data_dir: str, k: int = MAX_FEATURES) -> DataFrame:
    """Rank encoded features by ANOVA score against the label and flag the top `k`."""
    return column_ranking(Portfolio(spark, data_dir).model_frame(), OFFER_FEATURES, k)


def prepare_scoring_features(
    spark: SparkSession, data_dir: str, k: int = MAX_FEATURES
) -> DataFrame:
    """Transform the scoring batch with the top-`k` feature selection and scaling fitted on the training data."""
    portfolio = Portfolio(spark, data_dir)
    batch_df, selection = run_concurrently(
        spark,
        [
            portfolio.filled_batch,
            lambda: select_columns(portfolio.model_frame(), OFFER_FEATURES, k),
        ],
    )
    return batch_df.select(
        "panel_key", feature_array(selection.columns(k)).alias("features")
    )


def _impute(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    with_counts_df = rows.withColumn(
        "missing_cells", count_true(col(name).isNull() for name in spec.features)
    )
    return impute_nulls(with_counts_df, compute_fill_values(rows, spec))
