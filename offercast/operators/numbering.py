"""Global row numbers and cumulative sums without shuffling all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from offercast.sizing import (
    join_summary,
    collect_summary,
    coalesce_if_small,
    create_summary_df,
)
from offercast.sources.folders import stage


def number_rows_by_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a global 1-based row number, ordered by the partition `keys` and then by `order_by`.

    Each partition is sorted independently and offset by the row counts of the preceding ones. `df` is read twice.
    """
    counts_df = df.groupBy(*keys).agg(count("*").alias("_offset")).orderBy(*keys)
    partition_counts = collect_summary(counts_df, "pieces to number")
    offsets = accumulate((row["_offset"] for row in partition_counts), initial=0)
    offset_rows = [
        (*row[:-1], offset)
        for row, offset in zip(partition_counts, offsets, strict=False)
    ]

    numbered_df = df.withColumn(
        name, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    joined_df = join_summary(
        numbered_df,
        create_summary_df(df.sparkSession, offset_rows, counts_df.schema),
        keys,
    )
    return joined_df.withColumn(name, col(name) + col("_offset")).drop("_offset")


def with_cumulative_offsets(
    df: DataFrame, order_by: Sequence[str | Column], **amounts: Column
) -> DataFrame:
    """Add a column per named amount with its cumulative sum in `order_by` order, excluding the current row.

    Rows are range-partitioned, summed within each partition and offset by the totals of the preceding partitions.
    Only those totals, one row per partition, are processed by a single task or broadcast.
    """
    # Range boundaries are sampled, so materialize the partitioned data to keep both reads consistent.
    staged_df = stage(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    preceding_ranges = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def sum_over(amount: Column, window: Window) -> Column:
        return coalesce(F.sum(amount).over(window), lit(0))

    totals_df = staged_df.groupBy("_range").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    range_offset = struct(
        *(sum_over(col(name), preceding_ranges).alias(name) for name in amounts)
    )
    range_offsets_df = totals_df.select("_range", range_offset.alias("_shift"))
    offsets = {
        name: col("_shift")[name] + sum_over(amount, preceding_rows)
        for name, amount in amounts.items()
    }
    return (
        staged_df.join(broadcast(range_offsets_df), "_range")
        .withColumns(offsets)
        .drop("_range", "_shift")
    )


def number_rows(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add a global 1-based row number in `order_by` order. Only a local, in-memory DataFrame is sorted in one task."""
    if df.isLocal():
        return coalesce_if_small(df).withColumn(
            name, row_number().over(Window.orderBy(*order_by)).cast("long")
        )
    return with_cumulative_offsets(df, order_by, **{name: lit(1)}).withColumn(
        name, col(name) + 1
    )
