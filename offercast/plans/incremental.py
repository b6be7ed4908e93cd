"""Update stored tables incrementally, without a full rebuild."""

from dataclasses import replace
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, struct

from offercast.functions.conditions import any_of
from offercast.functions.dates import month_start, shift_month
from offercast.functions.keys import hash_bucket
from offercast.operators.combining import union_tables
from offercast.operators.panel import LAG_MONTH, SpineJoin, prepare_panel
from offercast.plans.feature_tables import History, get_latest_profiles, training_table
from offercast.schemas import OBLIGATION_KEY, SNAPSHOT_ORDER
from offercast.sizing import collect_summary
from offercast.sources.folders import stage, temporary_folder
from offercast.sources.tables import KeyedTable, PartitionedTable

_PANEL_KEY = [*OBLIGATION_KEY, LAG_MONTH]
_PARTITION_COLUMNS = ["payment_month", "key_bucket"]


def merge_snapshots(profiles: KeyedTable, snapshots: DataFrame) -> None:
    """Upsert a batch of snapshots into the latest-profiles table by `customer_id`.

    Only a newer snapshot overwrites a profile, so stale and replayed batches are no-ops. Only the key and
    version columns of the existing profiles are read.
    """
    changes = get_latest_profiles(snapshots)
    existing = profiles.read()
    if existing is not None:
        version = struct(*SNAPSHOT_ORDER)
        joined = changes.join(
            existing.select("customer_id", version.alias("_stored")),
            "customer_id",
            "left",
        )
        changes = joined.filter(
            col("_stored").isNull() | (version > col("_stored"))
        ).drop("_stored")
    profiles.upsert(changes)


def split_by_arrival(history: History, since: datetime) -> tuple[History, History]:
    """Split payments and scores into rows loaded before `since` or at an unknown time, and all remaining rows.

    A naive datetime is treated as UTC.
    """
    since_utc = since.astimezone(UTC) if since.tzinfo else since.replace(tzinfo=UTC)

    def filter_panel(panel: DataFrame, new: bool) -> DataFrame:
        watermark = lit(since_utc.isoformat()).cast(panel.schema["loaded_at"].dataType)
        is_new = col("loaded_at") >= watermark
        return panel.filter(is_new if new else ~is_new | col("loaded_at").isNull())

    return tuple(
        replace(
            history,
            payments=filter_panel(history.payments, new),
            scores=filter_panel(history.scores, new),
        )
        for new in (False, True)
    )


class RefreshScope(NamedTuple):
    """The obligation-month keys affected by newly arrived data, and the matching spine rows.

    After recomputation, `rows` holds the training rows that replace the existing ones.
    """

    keys: DataFrame
    spine: DataFrame
    rows: DataFrame | None = None


class RefreshableTrainingTable:
    """The training table for a fixed spine, with a `refreshed` flag on each row.

    It is partitioned by payment month and a hash of the obligation key into `buckets` buckets. More buckets make
    late-arriving rows cheaper to merge; the bucket count must stay the same for the life of the table.
    """

    def __init__(self, spine: DataFrame, folder: str, buckets: int = 8):
        self.spine, self.buckets = spine, buckets
        self.table = PartitionedTable(spine.sparkSession, folder, _PARTITION_COLUMNS)

    def build(self, history: History) -> DataFrame:
        return self.table.replace(
            self._rows(self.spine, history, refreshed=False)
        ).drop("key_bucket")

    def affected_by(
        self, arrivals: History, staging_dir: str | None = None
    ) -> RefreshScope:
        """Find the keys and spine rows affected by `arrivals`, and materialize them for reuse across refreshes."""
        panels = (
            prepare_panel(df, OBLIGATION_KEY, "cutoff", ())
            for df in (arrivals.payments, arrivals.scores)
        )
        affected_keys = stage(union_tables(panels).dropna().distinct(), staging_dir)
        dated_spine = self.spine.withColumn(
            LAG_MONTH, shift_month(month_start(col("period")), -1)
        )
        affected_spine = (
            SpineJoin(dated_spine, "inner")
            .with_dimension(affected_keys, _PANEL_KEY)
            .rows()
        )
        return RefreshScope(affected_keys, stage(affected_spine, staging_dir))

    def recompute(
        self, scope: RefreshScope, history: History, staging_dir: str | None = None
    ) -> RefreshScope:
        """Materialize training rows for the affected spine, so repeated merges do not reread the history."""
        return scope._replace(
            rows=stage(self._rows(scope.spine, history, refreshed=True), staging_dir)
        )

    def refresh(
        self, history: History, arrivals: History, scope: RefreshScope | None = None
    ) -> DataFrame:
        """Recompute the obligation months affected by `arrivals`, which `history` must already include.

        Only partitions containing affected rows are overwritten. Rows are recomputed rather than appended, so the
        refresh is idempotent. To avoid repeating work, pass as `scope` the result of `affected_by` for these
        arrivals, or of `recompute` for these arrivals and this history.
        """
        with temporary_folder(self.table.spark, "refresh") as folder:
            scope = scope or self.affected_by(arrivals, folder)
            if scope.rows is None:
                scope = self.recompute(scope, history, folder)
            affected_keys, recomputed = scope.keys, scope.rows

            months = collect_summary(
                recomputed.groupBy("payment_month").agg(collect_set("key_bucket")),
                "months",
            )
            predicates = (
                (col("payment_month") == month) & col("key_bucket").isin(ids)
                for month, ids in months
            )
            existing = self.table.read(recomputed.schema).filter(any_of(predicates))
            flagged = SpineJoin(
                existing.withColumn(LAG_MONTH, col("payment_month")), "left"
            ).with_dimension(
                affected_keys.withColumn("_touched", lit(True)), _PANEL_KEY
            )
            unchanged = (
                flagged.rows()
                .filter(col("_touched").isNull())
                .select(*recomputed.columns)
            )
            return self.table.replace_partitions(
                union_tables([unchanged, recomputed])
            ).drop("key_bucket")

    def _rows(self, spine: DataFrame, history: History, refreshed: bool) -> DataFrame:
        bucket = hash_bucket(*OBLIGATION_KEY, buckets=self.buckets, seed=0)
        train_df = training_table(spine, history.for_inner_joins())
        return train_df.withColumns({"refreshed": lit(refreshed), "key_bucket": bucket})
