"""Batch scoring of obligations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    get,
    inline,
    lit,
    transform,
    when,
)

from offercast.functions.conditions import all_of
from offercast.functions.numbers import predicted_label
from offercast.ml.models import Model, validate_model, probability_by_model, score
from offercast.operators.cleaning import conform_features
from offercast.operators.imputation import FillValues, impute_within_groups
from offercast.plans.feature_tables import History, scoring_table
from offercast.plans.model_inputs import filled_batch, fit_fill_values
from offercast.schemas import OFFER_FEATURES, ROW_IDS
from offercast.sources.folders import staged
from offercast.sources.tables import PartitionedTable

SCORED_COLUMNS = (*ROW_IDS, "prediction", "probability")

_NEGLIGIBLE_EFFECT = 1e-9


def predict(
    df: DataFrame, model: Model, fill_values: FillValues | None = None
) -> DataFrame:
    """Return the ids, imputed features, `prediction` and `probability` for each row of a scoring table.

    Missing values are imputed from the batch itself unless `fill_values` is provided.
    """
    validate_model(model, OFFER_FEATURES)
    return score(filled_batch(df, fill_values), model)


def compare_with_incumbent(df: DataFrame, models: Mapping[int, Model]) -> DataFrame:
    """Score imputed rows with every model. `agrees` flags predictions that match the incumbent (lowest model id)."""
    scored_df = df.select(*ROW_IDS, probability_by_model(models).alias("_all")).select(
        "*", inline("_all")
    )
    prediction = predicted_label(col("probability"))
    incumbent = predicted_label(col("_all")[0]["probability"])
    return scored_df.withColumns(
        {"prediction": prediction, "agrees": prediction == incumbent}
    ).drop("_all")


def explain(df: DataFrame, model: Model) -> DataFrame:
    """Return ids, `probability`, `effects` and `main_reason` for each row of a materialized scoring table in one pass.

    A feature's effect is the drop in probability when only that feature is replaced by its baseline, the
    batch median or mode. `effects` follows feature order. `main_reason` is the feature with the largest
    positive effect, with ties broken by feature order, or null if no effect is positive.
    """
    validate_model(model, OFFER_FEATURES)
    baselines = {} if df.isEmpty() else fit_fill_values(df)
    used_features = {column.feature for column in model.columns} & baselines.keys()
    probability = model.probability()
    counterfactuals = {
        f"_typical_{name}": model.probability({name: baselines[name]})
        for name in used_features
    }
    scored_df = filled_batch(df, baselines).withColumns(
        {"probability": probability, **counterfactuals}
    )

    def compute_effect(name: str) -> Column:
        return (
            col("probability") - col(f"_typical_{name}")
            if name in used_features
            else lit(0.0)
        )

    effects_df = scored_df.select(
        *ROW_IDS,
        "probability",
        array(*map(compute_effect, OFFER_FEATURES.features)).alias("effects"),
    )
    max_effect = array_max("effects")
    position = array_position(
        transform("effects", lambda effect: effect >= max_effect - _NEGLIGIBLE_EFFECT),
        True,
    )
    reason = get(lit(list(OFFER_FEATURES.features)), position.cast("int") - 1)
    return effects_df.withColumn(
        "main_reason", when(max_effect > _NEGLIGIBLE_EFFECT, reason)
    )


def backfill_scores(
    spine_df: DataFrame, history: History, model: Model, folder: str
) -> DataFrame:
    """Score each month of the spine as a separate batch and overwrite that month's partition.

    All months run in a single query plan. A month with an entirely null feature gets null scores. Returns
    the full table, with all other partitions unchanged.
    """
    validate_model(model, OFFER_FEATURES)
    scoring_df = scoring_table(spine_df, history).filter(col("period").isNotNull())
    features_df = conform_features(scoring_df, OFFER_FEATURES).select(
        *ROW_IDS, *OFFER_FEATURES.features
    )
    has_all_features = all_of(col(name).isNotNull() for name in OFFER_FEATURES.features)
    score_cols = {
        name: when(has_all_features, col(name))
        for name in ("prediction", "probability")
    }
    with staged(features_df) as staged_df:
        imputed_df = impute_within_groups(staged_df, OFFER_FEATURES, ["period"])
        scored_df = (
            score(imputed_df, model).withColumns(score_cols).select(*SCORED_COLUMNS)
        )
        return PartitionedTable(
            spine_df.sparkSession, folder, "period"
        ).replace_partitions(scored_df)
