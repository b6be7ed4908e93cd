"""Queries for building and incrementally updating the feature tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offercast.functions.dates import month_from_parts, month_start
from offercast.operators.combining import split_by_range
from offercast.plans.feature_tables import get_latest_profiles, join_lagged_payments
from offercast.plans.incremental import (
    RefreshableTrainingTable,
    merge_snapshots,
    split_by_arrival,
)
from offercast.queries.portfolio import Portfolio
from offercast.schemas import LABEL, PUBLISHED_KEY
from offercast.sources.folders import new_temp_path, temporary_folder
from offercast.sources.tables import KeyedTable
from offercast.sources.warehouse import Warehouse


def snapshot_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each snapshot's ingestion and last-modified months; missing or invalid dates yield null."""
    return Portfolio(spark, data_dir)["customer_snapshots"].select(
        "snapshot_id",
        month_from_parts(col("snapshot_year"), col("snapshot_month")).alias(
            "ingestion_month"
        ),
        month_start(col("last_maintained")).alias("maintained_month"),
    )


def latest_customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest profile for each customer."""
    return get_latest_profiles(Portfolio(spark, data_dir)["customer_snapshots"])


def training_payment_lag(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Inner join the training spine to the previous month's payments and write the result."""
    portfolio = Portfolio(spark, data_dir)
    spine_df = portfolio["train_spine"].select(*PUBLISHED_KEY, LABEL, "period")
    warehouse = warehouse or Warehouse.fresh(spark)
    return warehouse.replace(
        "training_payments",
        join_lagged_payments(spine_df, portfolio["payments"], "inner"),
    )


def scoring_payment_lag(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Left join the scoring spine to the previous month's payments and write the result."""
    portfolio = Portfolio(spark, data_dir)
    spine_df = portfolio["score_spine"].select(*PUBLISHED_KEY, "period")
    warehouse = warehouse or Warehouse.fresh(spark)
    return warehouse.replace(
        "scoring_payments",
        join_lagged_payments(spine_df, portfolio["payments"], "left"),
    )


def training_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write each outcome joined to the previous month's payment and scores and the customer's latest profile."""
    warehouse = warehouse or Warehouse.fresh(spark)
    return warehouse.replace(
        "training_table", Portfolio(spark, data_dir).training_table()
    )


def scoring_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the scoring table with the same features as the training table, keeping obligations without history."""
    warehouse = warehouse or Warehouse.fresh(spark)
    return warehouse.replace(
        "scoring_table", Portfolio(spark, data_dir).scoring_table()
    )


def point_in_time_training_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the training table using each customer's latest profile known before the outcome month.

    Unlike `training_table`, this prevents future data from leaking into the model. Outcomes that precede the
    customer's first dated snapshot are excluded.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    return warehouse.replace(
        "training_table", Portfolio(spark, data_dir).point_in_time_training_table()
    )


def merge_customer_snapshots(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Upsert snapshot batches into a table of latest profiles in arrival order, then replay the first batch."""
    batches = split_by_range(
        Portfolio(spark, data_dir)["customer_snapshots"], col("snapshot_id"), deliveries
    )
    profiles = KeyedTable(spark, new_temp_path(spark, "profiles"), ["customer_id"])
    for batch_df in [*batches, batches[0]]:
        merge_snapshots(profiles, batch_df)
    return profiles.read()


def refresh_training_table(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Build the training table from data loaded before `since`, then merge the rest twice to exercise idempotency."""
    portfolio = Portfolio(spark, data_dir)
    history = portfolio.history.for_reuse()
    initial_history, increment = split_by_arrival(history, since)
    table = RefreshableTrainingTable(
        portfolio["train_spine"], new_temp_path(spark, "training-table")
    )
    table.build(initial_history)
    with temporary_folder(spark, "affected") as staging_dir:
        recomputed = table.recompute(
            table.affected_by(increment, staging_dir), history, staging_dir
        )
        table.refresh(history, increment, recomputed)
        return table.refresh(history, increment, recomputed)
