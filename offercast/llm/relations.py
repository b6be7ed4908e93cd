"""Skew-resistant joins and aggregations for tables where a hot key may hold most of the rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from offercast.llm.expressions import document_key
from offercast.sizing import prepare_lookup_table

# Number of salt buckets, which caps how many tasks one group's rows are spread across.
GROUP_PIECES = 4096


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def filter_documents(
    docs: DataFrame, lookup: DataFrame, keep: bool = True
) -> DataFrame:
    """Semi-join `docs` with `lookup` on `doc_id` and `text_hash`, or anti-join them if `keep=False`."""
    key_column = unused_column_name(docs, "listed")
    keys = prepare_lookup_table(
        lookup.select(struct("doc_id", "text_hash").alias(key_column))
    )
    return docs.join(
        keys, document_key() == col(key_column), "left_semi" if keep else "left_anti"
    )


def filter_groups(
    df: DataFrame,
    key: str,
    condition: Column,
    **aggs: tuple[Callable[[Column], Column], Column]
) -> DataFrame:
    """Return the rows of groups whose aggregates satisfy `condition`, with the aggregates added as columns.

    Each aggregate is a pair of a function (`F.sum`, `F.min` or `F.max`) and its argument. Groups are salted by
    `doc_id`, so only a group's partial aggregates are shuffled to a single task, and each salt bucket is joined with
    its own copy of the result.
    """
    salted = df.withColumn("_piece", pmod(xxhash64("doc_id"), lit(GROUP_PIECES)))
    partials = salted.groupBy(key, "_piece").agg(
        *(agg_fn(expr).alias(name) for name, (agg_fn, expr) in aggs.items())
    )
    window = Window.partitionBy(key)
    groups = partials.withColumns(
        {name: agg_fn(col(name)).over(window) for name, (agg_fn, _) in aggs.items()}
    )
    return salted.join(groups.filter(condition), [key, "_piece"]).drop("_piece")
