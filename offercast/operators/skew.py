"""Hot key detection and salted joins for data that may be skewed on either side.

Adaptive query execution splits many skewed partitions, but not those on the right of a left join, nor those
of a join that reuses the partitioning of an aggregate. Salting the hottest keys handles these cases too.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from offercast.session import ROWS_PER_KEY
from offercast.sizing import join_summary, is_small, create_summary_df

# Maps each hot key's values to its number of salt buckets.
HotKeys = Mapping[tuple, int]

# Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
_MAX_HOT_KEYS = 10_000
_MAX_SALT_BUCKETS = 16_384
_SAMPLED_ROWS_PER_SALT_BUCKET = 100


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], at_most: int = _MAX_HOT_KEYS
) -> HotKeys:
    """Return the most frequent keys that have more rows than a single task should process.

    Counts are estimated from a sample. This only affects data distribution: the join result is the same
    regardless of which keys are detected.
    """
    (hot_keys,) = find_hot_keys_of_each(df, [tuple(keys)], at_most).values()
    return hot_keys


def find_hot_keys_of_each(
    df: DataFrame, key_lists: Iterable[tuple[str, ...]], at_most: int = _MAX_HOT_KEYS
) -> dict[tuple[str, ...], HotKeys]:
    """Find hot keys for several lists of key columns in a single pass. See `find_hot_keys`."""
    hot_keys = {keys: {} for keys in key_lists}
    if not hot_keys or is_small(df):
        return hot_keys
    rows_per_key = ROWS_PER_KEY.get(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT_BUCKET / rows_per_key)
    rows_per_salt = rows_per_key * fraction
    key_sets = list(hot_keys)

    sample = df.select(*dict.fromkeys(chain(*key_sets))).sample(fraction, seed=0)
    exploded = sample.withColumn(
        "_list", explode(sequence(lit(0), lit(len(key_sets) - 1)))
    )
    key_structs = [
        when(col("_list") == i, struct(*keys)).alias(f"_key{i}")
        for i, keys in enumerate(key_sets)
    ]
    counts = exploded.groupBy("_list", *key_structs).agg(count("*").alias("_rows"))
    top_keys = (
        counts.filter(col("_rows") > rows_per_salt)
        .orderBy(desc("_rows"))
        .take(at_most * len(key_sets))
    )
    for i, *key_values, row_count in top_keys:
        hot_keys[key_sets[i]][tuple(key_values[i])] = min(
            math.ceil(row_count / rows_per_salt), _MAX_SALT_BUCKETS
        )
    return hot_keys


def salt_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_keys: HotKeys, salt_col: str
) -> DataFrame:
    """Add a zero-based salt column. Rows whose key is not hot get salt 0.

    The salt is deterministic across task retries. The hash includes the partition ID so that exact duplicate
    rows are also spread across buckets.
    """
    salt = pmod(xxhash64(spark_partition_id(), *df.columns), col("_pieces")).cast("int")
    return (
        _with_salt_counts(df, keys, hot_keys).withColumn(salt_col, salt).drop("_pieces")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys,
) -> DataFrame:
    """Perform an inner or left equi-join, salting hot keys and replicating their matching rows across salts.

    Every key in `right_hot_keys` that occurs in `left` must occur in `right`. Without hot keys this is a plain join.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    right_hot_keys = {
        key: num_salts for key, num_salts in right_hot_keys.items() if None not in key
    }
    salt_cols = []
    if left_hot_keys:
        left = salt_hot_keys(left, keys, left_hot_keys, "_left_salt")
        right = _replicate_across_salts(right, keys, left_hot_keys, "_left_salt").drop(
            "_pieces"
        )
        salt_cols.append("_left_salt")
    if not right_hot_keys:
        return left.join(right, [*keys, *salt_cols], how).drop(*salt_cols)

    right = salt_hot_keys(right, keys, right_hot_keys, "_right_salt")
    left = _replicate_across_salts(left, keys, right_hot_keys, "_right_salt")
    salt_cols.append("_right_salt")
    joined = left.join(
        right.withColumn("_matched", lit(True)), [*keys, *salt_cols], how
    )
    # Drop replicas that hit an empty salt bucket: their key has matches in another bucket.
    return joined.filter(col("_matched").isNotNull() | (col("_pieces") == 1)).drop(
        "_matched", "_pieces", *salt_cols
    )


def _replicate_across_salts(
    df: DataFrame, keys: Sequence[str], hot_keys: HotKeys, salt_col: str
) -> DataFrame:
    all_salts = explode(sequence(lit(0), col("_pieces") - 1))
    return _with_salt_counts(df, keys, hot_keys).withColumn(salt_col, all_salts)


def _with_salt_counts(
    df: DataFrame, keys: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    schema = df.select(*keys, lit(1).alias("_pieces")).schema
    salt_counts = create_summary_df(
        df.sparkSession,
        [(*key, num_salts) for key, num_salts in hot_keys.items()],
        schema,
    )
    return join_summary(df, salt_counts, keys).fillna(1, "_pieces")
