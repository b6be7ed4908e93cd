"""Maintain each customer's latest profile from snapshots that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from offercast.operators.panel import newest
from offercast.plans.feature_tables import select_profiles, clean_profiles
from offercast.schemas import SNAPSHOT_ORDER
from offercast.sources.tables import KeyedTable
from offercast.streaming.job import StreamingJob


class LatestProfiles(StreamingJob):
    """Upsert each customer's latest profile and `rows_seen` count into `profiles` from a stream of snapshots.

    The streaming state holds one row per customer, and each batch upserts only the customers it contains.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.profiles = KeyedTable(spark, f"{folder}/profiles", ["customer_id"])

    def transform(self, snapshots: DataFrame) -> DataFrame:
        profiles_df = select_profiles(snapshots)
        latest_df = profiles_df.groupBy("customer_id").agg(
            newest(profiles_df.columns[1:], SNAPSHOT_ORDER).alias("profile"),
            count("*").alias("rows_seen"),
        )
        return clean_profiles(latest_df.select("customer_id", "profile.*", "rows_seen"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.profiles.upsert(batch_df)
