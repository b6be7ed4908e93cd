"""Deterministic sampling, holdout splits and fold assignment based only on row content.

Row order, partitioning and task retries therefore never change a row's assignment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright, xxhash64

from offercast.functions.conditions import all_of, count_true
from offercast.functions.keys import hash_bucket
from offercast.operators.numbering import number_rows_by_partition
from offercast.operators.skew import find_hot_keys, salt_hot_keys

SEED = 42
HOLDOUT_SHARE = 0.2
FOLDS = 5

_HOLDOUT_BUCKETS = 1_000_000
_MAX_RANGE_BITS = 17
_MAX_ROWS_PER_RANGE = 32


def require_percent(percent: int) -> None:
    if type(percent) is not int or not 1 <= percent <= 100:
        raise ValueError(
            f"the percentage must be a whole number from 1 to 100, not {percent!r}"
        )


def in_sample(keys: Sequence[str], percent: int, seed: int = SEED) -> Column:
    """Return a predicate for whether a row's key is sampled. Larger samples are supersets of smaller ones.

    Rows with a null key are kept only at 100 percent.
    """
    require_percent(percent)
    if percent == 100:
        return lit(True)
    keys_not_null = all_of(col(key).isNotNull() for key in keys)
    return keys_not_null & (hash_bucket(*keys, buckets=100, seed=seed) < percent)


def sample_percent(
    df: DataFrame, keys: Sequence[str], percent: int, seed: int = SEED
) -> DataFrame:
    """Return all rows for a percentage of the keys. Tables sampled on the same keys remain joinable."""
    return df.filter(in_sample(keys, percent, seed))


def holdout_split(
    df: DataFrame,
    keys: Sequence[str],
    fraction: float = HOLDOUT_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add a `held_out` flag, true for about `fraction` of the keys. Rows sharing a key stay in the same split."""
    if not 0 < fraction < 1:
        raise ValueError(
            f"the held-out share must lie between 0 and 1, not {fraction!r}"
        )
    bucket = hash_bucket(*keys, buckets=_HOLDOUT_BUCKETS, seed=seed)
    return df.withColumn("held_out", bucket < fraction * _HOLDOUT_BUCKETS)


def assign_stratified_folds(
    df: DataFrame, label: str, num_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a zero-based `fold` column so that, within each label, fold sizes differ by at most one row.

    Rows are assigned round-robin, ordered by label and hash. `df` is read more than once.
    """
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {num_folds!r}")
    hashed = df.withColumn("_hash", xxhash64(lit(seed), *df.columns))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = {
        "_range": shiftright(
            "_hash", 64 - min(num_partitions.bit_length() + 2, _MAX_RANGE_BITS)
        )
    }
    if hot_keys := find_hot_keys(hashed, ["_hash"], _MAX_ROWS_PER_RANGE):
        # Salt heavily duplicated rows into their own buckets while preserving the sort order.
        bounds = (
            bound
            for (value,) in hot_keys
            for bound in (col("_hash") >= value, col("_hash") > value)
        )
        hashed = salt_hot_keys(hashed, ["_hash"], hot_keys, "_salt")
        buckets |= {"_side": count_true(bounds), "_salt": col("_salt")}
    ranked = number_rows_by_partition(
        hashed.withColumns(buckets), [label, *buckets], ["_hash", *df.columns], "_place"
    )
    return ranked.select(
        *df.columns, ((col("_place") - 1) % num_folds).cast("int").alias("fold")
    )
