"""Checkpointing and idempotent writes shared by all streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from offercast.operators.combining import union_tables
from offercast.session import is_local_mode
from offercast.sizing import create_summary_df
from offercast.sources.folders import list_names, parquet_writer

MICRO_BATCH = "micro_batch"


class StreamingJob(ABC):
    """Base class for jobs that store their checkpoint and tables under `folder` and resume from it on restart.

    After a restart, Spark passes any uncommitted micro-batch to `store` again, so `store` must be
    idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running if `every` is a trigger interval such as `1 minute`."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.store)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _temporary_conf_defaults(self.spark, _state_store_options(self.spark)):
            return writer.start()

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Return the stream whose micro-batches are passed to `store`."""
        (stream,) = streams
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""


@dataclass(frozen=True)
class BatchTable:
    """A table with one directory per micro-batch. A retried batch overwrites its own directory."""

    spark: SparkSession
    folder: str
    partition_by: tuple[str, ...] = ()
    fan_in: int = 8

    def __post_init__(self):
        if self.fan_in < 2:
            raise ValueError("fan_in must be at least 2")

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._save(df, self._location(batch_id))

    def read_batch(
        self, batch_id: int, schema: StructType | None = None
    ) -> DataFrame | None:
        """Read one batch, or return None if it is missing or only partially written."""
        location = self._location(batch_id)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(location) if self._is_complete(location) else None

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read all rows with a `micro_batch` column. Pass `schema` for a partitioned table, which may have no files."""
        if schema is None:
            return self.spark.read.parquet(self.folder)
        return self.spark.read.schema(
            StructType([*schema]).add(MICRO_BATCH, "integer")
        ).parquet(self.folder)

    def read_first(self, num_batches: int, schema: StructType) -> DataFrame:
        """Read the first `num_batches` batches, for jobs that reread their history on every batch.

        Tiered compaction happens on first read: `fan_in` batches are merged into one segment, `fan_in` segments
        into a larger one, and so on. Both the number of directories read and the write amplification are
        therefore logarithmic in `num_batches`.
        """
        segments = [create_summary_df(self.spark, [], schema)]
        segment_size = 1
        while num_batches:
            if num_batches % (segment_size * self.fan_in):
                num_batches -= segment_size
                segments.append(self._run(num_batches, segment_size, schema))
            else:
                segment_size *= self.fan_in
        return union_tables(segments)

    def _run(self, start_id: int, size: int, schema: StructType) -> DataFrame:
        """Read a segment of consecutive batches, compacting if needed. The underscore in `_runs` hides it from `read`."""
        location = (
            f"{self.folder}/_runs/{start_id}-{start_id + size - 1}"
            if size > 1
            else self._location(start_id)
        )
        if size > 1 and not self._is_complete(location):
            step = size // self.fan_in
            merged_df = union_tables(
                self._run(start, step, schema)
                for start in range(start_id, start_id + size, step)
            )
            self._save(merged_df.hint("rebalance", *self.partition_by), location)
        return self.spark.read.schema(schema).parquet(location)

    def _save(self, df: DataFrame, location: str) -> None:
        parquet_writer(df).save(
            location, mode="overwrite", partitionBy=list(self.partition_by)
        )

    def _is_complete(self, location: str) -> bool:
        return "_SUCCESS" in list_names(self.spark, location)

    def _location(self, batch_id: int) -> str:
        return f"{self.folder}/{MICRO_BATCH}={batch_id}"


def _state_store_options(spark: SparkSession) -> dict[str, str]:
    """Return RocksDB state store options. State never expires in these jobs, so it is kept on disk, not on the heap."""
    prefix = "spark.sql.streaming.stateStore"
    options = {
        f"{prefix}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{prefix}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local_mode(spark):
        # Spark never coalesces state partitions, and each partition opens its own state stores.
        options["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return options


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, options: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply options that are unset in the session, so a query can copy them at startup."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
