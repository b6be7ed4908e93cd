"""Variance, ranking and drift reports for encoded feature columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    sqrt,
    struct,
    try_divide,
    zeroifnull,
)

from offercast.ml.encoding import unpivot_categories, column_name
from offercast.ml.moments import (
    COLUMN_KEY,
    ColumnStatistics,
    compute_entry_moments,
    merge_moments,
)
from offercast.ml.selection import MAX_FEATURES, LabelledRows, feature_ranking_order
from offercast.operators.numbering import number_rows
from offercast.schemas import FeatureSpec
from offercast.sizing import coalesce_if_small, materialize_summary


def column_variances(df: DataFrame, spec: FeatureSpec, group_col: str) -> DataFrame:
    """Compute each encoded column's `variance`, both overall and grouped by the string column `group_col`.

    Overall rows have a null `group_col`. `kept` is false for constant columns.
    """
    by_group = coalesce_if_small(
        materialize_summary(compute_entry_moments(df, spec, [group_col]))
    )
    group_sizes = (
        by_group.filter(col("feature_no") == 0)
        .groupBy(group_col)
        .agg(F.sum("moments.entries").alias("rows"))
    )
    total_rows = group_sizes.agg(zeroifnull(F.sum("rows"))).first()[0]
    overall = merge_moments(by_group).withColumns(
        {group_col: lit(None), "rows": lit(total_rows)}
    )

    # Report every group and column pair, even though an indicator has no moments in groups without its category.
    join_key = struct(group_col, *COLUMN_KEY).alias("cell")
    all_pairs = group_sizes.crossJoin(overall.select(*COLUMN_KEY)).select("*", join_key)
    grouped = all_pairs.join(by_group.select(join_key, "moments"), "cell", "left").drop(
        "cell"
    )

    stats = ColumnStatistics(col("moments"), col("rows"))
    return overall.unionByName(grouped).select(
        group_col,
        column_name(),
        stats.variance.alias("variance"),
        (~stats.constant).alias("kept"),
    )


def column_ranking(
    df: DataFrame, spec: FeatureSpec, k: int = MAX_FEATURES
) -> DataFrame:
    """Return each non-constant column's `position` and ANOVA `f_value`, flagging the top `k` as `selected`."""
    scored = number_rows(
        materialize_summary(LabelledRows.whole(df, spec).anova([{0}])),
        COLUMN_KEY,
        "position",
    )
    non_constant = scored.filter(~col("constant"))
    top_k = [
        row.position for row in non_constant.orderBy(*feature_ranking_order()).take(k)
    ]
    position = col("position")
    return non_constant.select(
        column_name(),
        position.cast("int"),
        "f_value",
        position.isin(top_k).alias("selected"),
    )


def feature_drift(
    train_df: DataFrame, batch_df: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Compute each training column's mean shift in the batch, measured in training standard deviations."""

    def compute_column_moments(df: DataFrame, alias: str) -> DataFrame:
        return compute_entry_moments(df, spec).select(
            column_name(), col("moments").alias(alias)
        )

    train_stats = ColumnStatistics(col("train"), lit(train_df.count()))
    batch_stats = ColumnStatistics(col("scoring"), lit(batch_df.count()))
    train_stddev = sqrt(train_stats.variance)
    return (
        compute_column_moments(train_df, "train")
        .join(compute_column_moments(batch_df, "scoring"), "column_name", "left")
        .select(
            "column_name",
            train_stats.mean.alias("train_mean"),
            train_stddev.alias("train_deviation"),
            batch_stats.mean.alias("batch_mean"),
            try_divide(batch_stats.mean - train_stats.mean, train_stddev).alias(
                "mean_shift"
            ),
        )
    )


def unseen_categories(
    train_df: DataFrame, predictions: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Return the row count and mean probability of each category in a scored batch that is absent from training."""
    batch_categories = (
        unpivot_categories(predictions, spec.categorical, keep=["probability"])
        .groupBy("feature", "category")
        .agg(
            count("*").alias("row_count"), avg("probability").alias("mean_probability")
        )
    )
    return batch_categories.join(
        unpivot_categories(train_df, spec.categorical).distinct(),
        ["feature", "category"],
        "left_anti",
    )
