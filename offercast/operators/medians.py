"""Exact medians of columns that are far too large for one task.

Spark's `median` holds all distinct values of a column in one aggregation buffer. This module first uses quantile
sketches to narrow the range around each median, then sorts only the few values left in that range.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from offercast.functions.literals import literal_array
from offercast.functions.numbers import finite
from offercast.session import ROWS_PER_KEY
from offercast.sizing import join_summary, is_small, materialize_summary

# Each pass splits the range into equal-frequency slices. The sketch error is less than one slice, so the
# slices holding the middle ranks, plus one on each side, are guaranteed to contain the median.
_SLICES = 1_000
_SKETCH_ACCURACY = 2 * _SLICES
_MAX_SLICES_KEPT = 5


def compute_exact_medians(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact `median` per group and `feature` with at least one finite value.

    For an even count, the median is the mean of the two middle values. `df` is read several times.
    """
    keys = [*by, "feature"]
    numeric_df = df.select(
        *by, *(finite(col(name).cast("double")).alias(name) for name in columns)
    )
    values_df = numeric_df.unpivot(list(by), list(columns), "feature", "value").filter(
        col("value").isNotNull()
    )
    if not is_small(df):
        values_df = _clamp_to_median_range(values_df, keys)

    window = Window.partitionBy(*keys)
    histogram_df = values_df.groupBy(*keys, "value").agg(count("*").alias("_rows"))
    midpoint_offset = 2 * F.sum("_rows").over(window.orderBy("value")) - F.sum(
        "_rows"
    ).over(window)
    lower_median = F.min(when(col("_past_half") >= 0, col("value")))
    upper_median = F.min(when(col("_past_half") > 0, col("value")))
    ranked_df = histogram_df.withColumn("_past_half", midpoint_offset)
    return ranked_df.groupBy(*keys).agg(
        (lower_median / 2 + upper_median / 2).alias("median")
    )


def _clamp_to_median_range(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Clamp values to a narrow range around the median, which leaves the median unchanged.

    Each pass narrows the range about 200-fold, until one task can sort the values left inside.
    """
    max_rows = ROWS_PER_KEY.get(values_df.sparkSession)
    bounded_df = values_df.withColumns({"_low": lit(-math.inf), "_high": lit(math.inf)})
    while True:
        ranges_df = materialize_summary(_narrow_bounds(bounded_df, keys))
        bounded_df = join_summary(values_df, ranges_df, keys)
        if ranges_df.filter(
            col("_inside") * _MAX_SLICES_KEPT / _SLICES > max_rows
        ).isEmpty():
            return bounded_df.select(
                *keys, least(greatest("value", "_low"), "_high").alias("value")
            )


def _narrow_bounds(bounded_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's narrowed bounds and the number of values strictly inside its previous bounds."""
    value = col("value")
    low = col("_low")
    high = col("_high")
    in_range_value = when((value > low) & (value < high), value)
    probabilities = literal_array((i / _SLICES for i in range(_SLICES + 1)), "double")
    quantiles_df = bounded_df.groupBy(*keys, "_low", "_high").agg(
        count("*").alias("_rows"),
        count_if(value <= low).alias("_below"),
        count(in_range_value).alias("_inside"),
        percentile_approx(in_range_value, probabilities, _SKETCH_ACCURACY).alias(
            "_cuts"
        ),
    )

    def rank_to_slice(rank: Column) -> Column:
        return try_divide((rank - col("_below")) * _SLICES, col("_inside"))

    def get_boundary(index: Column) -> Column:
        return (
            when(index < 0, low)
            .when(index > _SLICES, high)
            .otherwise(get("_cuts", index.cast("int")))
        )

    median_rank = (col("_rows") + 1) / 2
    return quantiles_df.select(
        *keys,
        coalesce(get_boundary(floor(rank_to_slice(floor(median_rank))) - 1), low).alias(
            "_low"
        ),
        coalesce(get_boundary(ceil(rank_to_slice(ceil(median_rank))) + 1), high).alias(
            "_high"
        ),
        "_inside",
    )
