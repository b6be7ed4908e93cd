"""Union and split operations for DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx

from offercast.functions.conditions import count_true
from offercast.functions.keys import hash_bucket


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_source(tables: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union the tables with `union_tables`, prepending a column that names each row's source table."""
    return union_tables(
        df.select(lit(name).alias(source_column), "*") for name, df in tables.items()
    )


def split_randomly(df: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split `df` by row hash into DataFrames of similar size. Each row appears in exactly one."""
    bucket = hash_bucket(*df.columns, buckets=num_splits, seed=0)
    return [df.filter(bucket == i) for i in range(num_splits)]


def split_by_range(df: DataFrame, sort_key: Column, num_splits: int) -> list[DataFrame]:
    """Split all rows into disjoint, consecutive `sort_key` ranges of similar size. Nulls go in the first split."""
    (boundaries,) = df.agg(
        percentile_approx(sort_key, [i / num_splits for i in range(num_splits)])
    ).first()
    bucket = count_true(sort_key > lit(boundary) for boundary in (boundaries or [])[1:])
    return [df.filter(bucket == i) for i in range(num_splits)]
