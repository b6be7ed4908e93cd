"""Composite keys and hash buckets built from multiple columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, pmod, xxhash64


def composite_key(*columns: str, separator: str = "#") -> Column:
    """Concatenate the columns as strings with `separator`, returning null if any of them is null."""
    parts = [
        part
        for column in columns
        for part in (lit(separator), col(column).cast("string"))
    ]
    return concat(*parts[1:])


def hash_bucket(*columns: str, buckets: int, seed: int) -> Column:
    """Hash the columns and seed to a deterministic, pseudorandom bucket in `[0, buckets)`."""
    return pmod(xxhash64(lit(seed), *columns), lit(buckets))
