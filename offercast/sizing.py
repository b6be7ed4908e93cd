"""Size-based execution strategies and row limits for collects and broadcasts."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offercast.session import BROADCAST_ROWS, SMALL_INPUT_BYTES
from offercast.sources.folders import stage

MAX_SUMMARY_ROWS = 1_000_000


def is_small(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is below `SMALL_INPUT_BYTES`, without reading any data."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) < SMALL_INPUT_BYTES.get(df.sparkSession)


def collect_summary(
    df: DataFrame, description: str, limit: int = MAX_SUMMARY_ROWS
) -> list[Row]:
    """Collect a small aggregate to the driver, raising instead of truncating if it exceeds `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"too many {description}: more than {limit:,}")
    return rows


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that Spark knows its exact size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def materialize_summary(df: DataFrame) -> DataFrame:
    """Materialize an aggregate for reuse: in memory if it is within the broadcast limit, otherwise in storage."""
    limit = BROADCAST_ROWS.get(df.sparkSession)
    rows = df.take(limit + 1)
    return (
        create_summary_df(df.sparkSession, rows, df.schema)
        if len(rows) <= limit
        else stage(df)
    )


def coalesce_if_small(summary_df: DataFrame) -> DataFrame:
    """Coalesce an in-memory summary to one partition so that further aggregation avoids a shuffle."""
    return summary_df.coalesce(1) if summary_df.isLocal() else summary_df


def prepare_lookup_table(df: DataFrame, entries: Column | None = None) -> DataFrame:
    """Stage the lookup side of a join and add a broadcast hint if it is within the broadcast limit.

    For rows that hold arrays, `entries` is each row's contribution to the size. Larger tables use a shuffle join;
    because they are read from storage, adaptive query execution can split that join's skewed partitions.
    """
    staged_df = stage(df)
    size = (
        staged_df.count()
        if entries is None
        else staged_df.agg(F.sum(entries)).first()[0] or 0
    )
    return (
        broadcast(staged_df)
        if size <= BROADCAST_ROWS.get(df.sparkSession)
        else staged_df
    )


def join_summary(
    df: DataFrame, summary_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join `df` to a summary on `join_keys` using null-safe equality.

    An in-memory summary has already passed a size check, so it is broadcast to avoid shuffling `df`.
    """
    key_aliases = {key: f"_summary_{key}" for key in join_keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    lookup_df = (
        broadcast(summary_df) if summary_df.isLocal() else summary_df
    ).withColumnsRenamed(key_aliases)
    return df.join(lookup_df, join_condition, "left").drop(*key_aliases.values())
