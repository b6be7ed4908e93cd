"""Queries for batch scoring and publishing predictions."""

from pyspark.sql import DataFrame, SparkSession

from offercast.ml.families import LOGISTIC
from offercast.ml.models import Model, validate_model, score
from offercast.ml.registry import ChampionStore
from offercast.ml.selection import MAX_FEATURES, select_columns
from offercast.plans import publishing
from offercast.plans.feature_reports import unseen_categories
from offercast.plans.model_inputs import fit_training_fill_values
from offercast.plans.scoring import (
    SCORED_COLUMNS,
    backfill_scores,
    compare_with_incumbent,
    explain,
    predict,
)
from offercast.queries.portfolio import Portfolio
from offercast.schemas import OFFER_FEATURES
from offercast.session import run_concurrently
from offercast.sources.folders import new_temp_path, stage
from offercast.sources.warehouse import Warehouse


def impute_and_score(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Impute the scoring table from batch statistics, apply the serving model and write the predictions."""
    warehouse = warehouse or Warehouse.fresh(spark)
    return warehouse.replace("predictions", _predict_with_incumbent(spark, data_dir))


def score_with_training_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the batch with fill values fitted on the training table, so scores do not depend on batch composition."""
    portfolio = Portfolio(spark, data_dir)
    fill_values = fit_training_fill_values(portfolio["train_spine"], portfolio.history)
    return predict(
        portfolio.scoring_table(), portfolio.incumbent(), fill_values
    ).select(*SCORED_COLUMNS)


def score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the batch with each saved model and flag predictions that agree with the serving model."""
    portfolio = Portfolio(spark, data_dir)
    scored_df = compare_with_incumbent(
        *run_concurrently(spark, [portfolio.filled_batch, portfolio.models])
    )
    return scored_df.select(
        "panel_key",
        "origin_obligation_id",
        "model_id",
        "prediction",
        "probability",
        "agrees",
    )


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions to each obligation's probability and identify the top positive contributor."""
    portfolio = Portfolio(spark, data_dir)
    return explain(
        *run_concurrently(
            spark, [lambda: stage(portfolio.scoring_table()), portfolio.incumbent]
        )
    )


def model_roundtrip(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Compare a logistic model's batch scores before and after saving and reloading it."""
    data = Portfolio(spark, data_dir)
    batch_df, model = run_concurrently(
        spark, [data.filled_batch, lambda: _fit_logistic(data.stored_model_frame())]
    )
    store = data.champion_store(folder=model_folder)
    store.promote(model)
    reloaded_model = ChampionStore(spark, store.folder).load()
    validate_model(reloaded_model, OFFER_FEATURES)
    return score(batch_df, reloaded_model).select(
        *SCORED_COLUMNS, model.probability().alias("probability_before")
    )


def score_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report batch categories unseen in training and how a newly fitted logistic model scores their rows."""
    portfolio = Portfolio(spark, data_dir)
    train_df = portfolio.stored_model_frame()
    batch_df, model = run_concurrently(
        spark, [portfolio.filled_batch, lambda: _fit_logistic(train_df)]
    )
    return unseen_categories(train_df, score(batch_df, model), OFFER_FEATURES)


def backfill_monthly_scores(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score each historical month as a separate batch with the serving model and write the scores by month."""
    portfolio = Portfolio(spark, data_dir)
    folder = folder or new_temp_path(spark, "scores")
    return backfill_scores(
        portfolio["train_spine"], portfolio.history, portfolio.incumbent(), folder
    )


def publish_submission(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish each scored obligation's ID and label as a table and as CSV, then read the CSV back."""
    warehouse = warehouse or Warehouse.fresh(spark)
    submission_df = publishing.build_submission(
        impute_and_score(spark, data_dir, warehouse)
    )
    return publishing.publish(
        submission_df, "submission", warehouse, warehouse.location("exports")
    )


def publish_result(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish IDs, labels and probabilities to five decimal places, then read the CSV back."""
    warehouse = warehouse or Warehouse.fresh(spark)
    result_df = publishing.result(impute_and_score(spark, data_dir, warehouse))
    return publishing.publish(
        result_df, "result", warehouse, warehouse.location("exports")
    )


def customer_offer_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers who should receive an offer, each with their top-priority obligation."""
    return publishing.build_offer_list(_predict_with_incumbent(spark, data_dir))


def repeated_output_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs in the output to be published and flag those with conflicting labels."""
    return publishing.find_duplicate_ids(_predict_with_incumbent(spark, data_dir))


def _predict_with_incumbent(spark: SparkSession, data_dir: str) -> DataFrame:
    portfolio = Portfolio(spark, data_dir)
    return predict(
        *run_concurrently(
            spark, [lambda: stage(portfolio.scoring_table()), portfolio.incumbent]
        )
    )


def _fit_logistic(train_df: DataFrame) -> Model:
    return LOGISTIC.fit(select_columns(train_df, OFFER_FEATURES), k=MAX_FEATURES)
