"""Missing value imputation, using the median for numeric features and the mode for categorical ones."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from offercast.functions.numbers import finite
from offercast.operators.medians import compute_exact_medians
from offercast.schemas import FeatureSpec
from offercast.sizing import join_summary, materialize_summary

FillValues = Mapping[str, float | str]

# The quantile sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000


def compute_modes(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the `mode` per group and `feature` with any non-null value. Ties go to the smallest by code point."""
    values_df = df.unpivot(list(by), list(columns), "feature", "mode").filter(
        col("mode").isNotNull()
    )
    counts_df = values_df.groupBy(*by, "feature", "mode").agg(count("*").alias("_rows"))
    return counts_df.groupBy(*by, "feature").agg(
        F.min(struct(-col("_rows"), "mode"))["mode"].alias("mode")
    )


def compute_approximate_medians(
    df: DataFrame, columns: Sequence[str], accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Compute each column's present and missing counts and approximate median (`fill_value`) in a single pass."""
    summaries = []
    for name in columns:
        value = finite(col(name).cast("double"))
        summaries.append(
            struct(
                lit(name).alias("feature"),
                count(value).alias("present_rows"),
                count_if(value.isNull()).alias("missing_rows"),
                percentile_approx(value, 0.5, accuracy).alias("fill_value"),
            )
        )
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def compute_fill_values(df: DataFrame, spec: FeatureSpec) -> FillValues:
    """Return the exact median or the mode of each feature, omitting features that are entirely missing in `df`."""
    rows = _build_fill_value_table(df, spec, by=()).collect()
    return {
        row["feature"]: row["median" if row["feature"] in spec.numeric else "mode"]
        for row in rows
    }


def impute_nulls(df: DataFrame, fill_values: FillValues) -> DataFrame:
    return df.withColumns(
        {name: coalesce(name, lit(value)) for name, value in fill_values.items()}
    )


def impute_within_groups(
    df: DataFrame, spec: FeatureSpec, by: Sequence[str]
) -> DataFrame:
    """Impute nulls with each group's median or mode. A feature that is entirely missing in a group stays null there."""

    def pivot(name: str, statistic: str) -> Column:
        return F.max(when(col("feature") == name, col(statistic))).alias(name)

    aggs = [pivot(name, "median") for name in spec.numeric] + [
        pivot(name, "mode") for name in spec.categorical
    ]
    fill_values_df = (
        _build_fill_value_table(df, spec, by)
        .groupBy(*by)
        .agg(struct(*aggs).alias("_fills"))
    )
    joined_df = join_summary(df, materialize_summary(fill_values_df), by)
    imputed_df = joined_df.withColumns(
        {name: coalesce(name, col("_fills")[name]) for name in spec.features}
    )
    return imputed_df.drop("_fills")


def _build_fill_value_table(
    df: DataFrame, spec: FeatureSpec, by: Sequence[str]
) -> DataFrame:
    if not spec.categorical:
        return compute_exact_medians(df, spec.numeric, by)
    if not spec.numeric:
        return compute_modes(df, spec.categorical, by)
    medians_df = compute_exact_medians(df, spec.numeric, by)
    return medians_df.unionByName(
        compute_modes(df, spec.categorical, by), allowMissingColumns=True
    )
