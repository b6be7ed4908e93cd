"""Means and variances of all encoded columns, computed without materializing the encoded matrix.

Each row has one sparse entry per feature: its numeric value, or a 1 for its category's indicator. Only these
entries are aggregated, and the implicit zeros are accounted for afterwards, so the cost does not depend on the
number of categories.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
)

from offercast.schemas import FeatureSpec

# Composite key of an encoded column. Sorting by it gives the encoding order.
COLUMN_KEY = ("feature_no", "feature", "category")


def compute_entry_moments(
    df: DataFrame, spec: FeatureSpec, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row of moments per group and encoded column with at least one entry.

    The `moments` struct holds the count (`entries`), sum (`total`), sum of squared deviations (`squares`),
    minimum (`low`) and maximum (`high`) of the entries.
    """

    def build_entry(feature_no: int, name: str) -> Column:
        category, value = (
            (lit(None), col(name)) if name in spec.numeric else (col(name), lit(1.0))
        )
        return struct(
            lit(feature_no).alias("feature_no"),
            category.cast("string").alias("category"),
            value.alias("value"),
        )

    entries = df.select(
        *group_cols,
        inline(array(*(build_entry(*feature) for feature in enumerate(spec.features))))
    )
    count = F.count("value")
    moments = _moments(
        count, F.sum("value"), var_pop("value") * count, F.min("value"), F.max("value")
    )
    summary = entries.groupBy(*group_cols, "feature_no", "category").agg(moments)
    return summary.withColumn(
        "feature", get(lit(list(spec.features)), col("feature_no"))
    )


def merge_moments(summary: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Roll up the moments of finer-grained groups to `group_cols` without rescanning the source rows."""
    moments = col("moments")
    window = Window.partitionBy(*group_cols, *COLUMN_KEY)
    pooled_mean = try_divide(
        F.sum(moments["total"]).over(window), F.sum(moments["entries"]).over(window)
    )
    shifted = summary.withColumn(
        "_shift", try_divide(moments["total"], moments["entries"]) - pooled_mean
    )
    sum_squares = moments["squares"] + moments["entries"] * col("_shift") ** 2
    return shifted.groupBy(*group_cols, *COLUMN_KEY).agg(
        _moments(
            F.sum(moments["entries"]),
            F.sum(moments["total"]),
            F.sum(sum_squares),
            F.min(moments["low"]),
            F.max(moments["high"]),
        )
    )


class ColumnStatistics:
    """Summary statistic expressions for an encoded column over `rows` rows, treating absent entries as 0.

    `moments` is null for a column without entries. Constant columns are detected by comparing the minimum and
    maximum, so floating-point error never gives them a nonzero variance.
    """

    def __init__(self, moments: Column, rows: Column):
        count = moments["entries"]
        self.total = coalesce(moments["total"], lit(0.0))
        self.constant = moments.isNull() | (
            (count == rows) & (moments["low"] == moments["high"])
        )
        zero_correction = try_divide(
            self.total * try_divide(self.total, count) * (rows - count), rows
        )
        self.squares = when(self.constant, 0.0).otherwise(
            moments["squares"] + zero_correction
        )
        self.mean = try_divide(self.total, rows)
        self.variance = try_divide(self.squares, rows)


def _moments(
    count: Column,
    total: Column,
    sum_squares: Column,
    min_value: Column,
    max_value: Column,
) -> Column:
    fields = {
        "entries": count,
        "total": total,
        "squares": sum_squares,
        "low": min_value,
        "high": max_value,
    }
    return struct(*(value.alias(name) for name, value in fields.items())).alias(
        "moments"
    )
