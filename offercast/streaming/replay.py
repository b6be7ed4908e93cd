"""Replay stored tables through a streaming job for backfills or testing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from offercast.operators.combining import split_randomly
from offercast.sources.folders import parquet_writer
from offercast.streaming.job import StreamingJob

DELIVERIES = 3


class Inbox:
    """A landing directory for Parquet files that serves as a streaming source."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def deliver(self, df: DataFrame) -> None:
        parquet_writer(df).save(self.folder, mode="append")

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(self.schema).parquet(self.folder)


def feed(job: StreamingJob, *deliveries: DataFrame) -> None:
    """Append one DataFrame to each job input, then run the job from its checkpoint until it has caught up."""
    sources = [
        Inbox(job.spark, f"{job.folder}/inbox-{i}", df.schema)
        for i, df in enumerate(deliveries)
    ]
    for source, df in zip(sources, deliveries, strict=True):
        source.deliver(df)
    job.start(*(source.stream() for source in sources)).awaitTermination()


def replay(job: StreamingJob, *tables: DataFrame, deliveries: int = DELIVERIES) -> None:
    """Replay the tables in `deliveries` random splits, restarting the job from its checkpoint for each split."""
    for splits in zip(
        *(split_randomly(table, deliveries) for table in tables), strict=True
    ):
        feed(job, *splits)
