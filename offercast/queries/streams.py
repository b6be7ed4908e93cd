"""Queries that replay stored tables through the streaming jobs in batches, restarting between batches."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from offercast.functions.dates import month_start
from offercast.ml.families import LOGISTIC, ModelFamily
from offercast.ml.registry import ChampionStore
from offercast.operators.combining import split_randomly, split_by_range
from offercast.plans.feature_tables import History
from offercast.plans.model_inputs import fit_training_fill_values
from offercast.plans.scoring import SCORED_COLUMNS
from offercast.plans.training import TrainingConfig
from offercast.queries.portfolio import Portfolio
from offercast.session import run_concurrently, run_once
from offercast.sources.folders import new_temp_path
from offercast.streaming.ingest import FileIngest
from offercast.streaming.job import MICRO_BATCH
from offercast.streaming.metrics import MonthlyMetrics
from offercast.streaming.pairing import PaymentStreamJoin
from offercast.streaming.profiles import LatestProfiles
from offercast.streaming.replay import DELIVERIES, feed, replay
from offercast.streaming.retraining import Retrainer
from offercast.streaming.scoring import SpineScorer


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each payment file exactly once as it arrives and return the ingested records."""
    job = FileIngest(spark, new_temp_path(spark, "file-ingest"), "payments")
    replay(job, Portfolio(spark, data_dir)["landing_files"])
    return job.records.read().drop(MICRO_BATCH)


def stream_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest profile for each customer from a stream of out-of-order snapshots."""
    job = LatestProfiles(spark, new_temp_path(spark, "latest-profiles"))
    replay(job, Portfolio(spark, data_dir)["customer_snapshots"])
    return job.profiles.read()


def stream_payment_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed outcome to its previous month's payments, regardless of arrival order."""
    portfolio = Portfolio(spark, data_dir)
    job = PaymentStreamJoin(spark, new_temp_path(spark, "payment-pairing"))
    replay(job, portfolio["train_spine"], portfolio["payments"])
    return job.pairs.read().drop(MICRO_BATCH)


def stream_score_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score obligations as they arrive, using the stored history and the serving model."""
    portfolio = Portfolio(spark, data_dir)
    job = _build_scorer(
        portfolio,
        portfolio.history.for_reuse(),
        portfolio.champion_store(portfolio.incumbent()),
    )
    replay(job, portfolio["score_spine"])
    return job.predictions.read().select(*SCORED_COLUMNS)


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the serving model's monthly performance metrics as outcomes arrive."""
    data = Portfolio(spark, data_dir)
    job = MonthlyMetrics(
        spark,
        new_temp_path(spark, "monthly-metrics"),
        data.history.for_reuse(),
        data.incumbent(),
    )
    replay(job, data["train_spine"])
    return job.metrics.read()


def stream_retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = DELIVERIES,
    families: Sequence[ModelFamily] = (LOGISTIC,),
) -> DataFrame:
    """Retrain as monthly outcomes arrive and score each batch with the latest champion.

    Return one row per delivery with its incumbent/challenger comparison and a summary of the rows scored after it.
    """
    portfolio = Portfolio(spark, data_dir)
    history = portfolio.history.for_reuse()
    champions = portfolio.champion_store(portfolio.incumbent())
    get_scorer = run_once(partial(_build_scorer, portfolio, history, champions))
    retrainer = Retrainer(
        new_temp_path(spark, "retrainer"), history, champions, TrainingConfig(families)
    )
    train_splits = split_by_range(
        portfolio["train_spine"], month_start(col("period")), deliveries
    )
    for train_df, batch_df in zip(
        train_splits, split_randomly(portfolio["score_spine"], deliveries), strict=True
    ):
        # Retraining does not need the scorer's fill values, so fit them concurrently with the first retraining run.
        scorer, _ = run_concurrently(
            spark, [get_scorer, partial(feed, retrainer, train_df)]
        )
        feed(scorer, batch_df)

    score_summary_df = (
        scorer.predictions.read()
        .groupBy(MICRO_BATCH)
        .agg(
            F.max("model_version").alias("scored_by_version"),
            count("*").alias("scored_rows"),
            F.sum("prediction").alias("offered_rows"),
            avg("probability").alias("mean_probability"),
        )
    )
    renames = {
        MICRO_BATCH: "delivery",
        "incumbent_score": "incumbent_f1",
        "challenger_score": "challenger_f1",
    }
    return (
        retrainer.decisions.read()
        .join(score_summary_df, MICRO_BATCH, "left")
        .withColumnsRenamed(renames)
    )


def _build_scorer(
    data: Portfolio, history: History, champions: ChampionStore
) -> SpineScorer:
    """Build a scorer that imputes missing values from training table statistics."""
    fill_values = fit_training_fill_values(data["train_spine"], history)
    return SpineScorer(
        new_temp_path(data.spark, "scorer"), history, fill_values, champions
    )
