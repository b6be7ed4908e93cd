"""Data quality checks for the five sources: invalid rows, duplicates and join coverage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lit,
    months_between,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType

from offercast.functions.conditions import any_of
from offercast.functions.dates import month_from_parts, month_start
from offercast.functions.numbers import finite
from offercast.operators.combining import union_with_source
from offercast.operators.panel import (
    LAG_MONTH,
    get_months_to_read,
    prepare_panel,
    prepare_spine,
)
from offercast.plans.feature_tables import get_latest_profiles, panel_key
from offercast.plans.model_inputs import bad_label
from offercast.schemas import (
    LABEL,
    MONTH_COLUMNS,
    OBLIGATION_KEY,
    PAYMENT_COLUMNS,
    SCORE_COLUMNS,
    SOURCE_SCHEMAS,
    columns_of_type,
    require_schema,
)

Sources = Mapping[str, DataFrame]

_PANEL_KEY = [*OBLIGATION_KEY, LAG_MONTH]
_PANEL_VALUES = {"payments": PAYMENT_COLUMNS, "obligation_scores": SCORE_COLUMNS}
# In these sources, rows are duplicates if and only if they share this key.
_ROW_KEYS = {"customer_snapshots": ["snapshot_id"]}
# Log2 of the number of HyperLogLog registers, chosen for a standard error below one percent.
_SKETCH_BITS = 15


def check_schemas(sources: Sources) -> None:
    """Raise an error unless every source has the expected columns and types."""
    for name, schema in SOURCE_SCHEMAS.items():
        require_schema(sources[name], schema, name)


def count_quality_issues(sources: Sources, repeats: bool = True) -> DataFrame:
    """Count invalid, incomplete and duplicate rows per source. Only the duplicate check (`repeats`) needs a shuffle."""
    return union_with_source(
        {
            name: _count_source_issues(name, sources[name], repeats)
            for name in SOURCE_SCHEMAS
        },
        "source_table",
    )


def find_invalid_rows(sources: Sources) -> DataFrame:
    """Return every row with a null id, invalid month or invalid label, along with its source and `reasons`."""

    def select_invalid_rows(name: str) -> DataFrame:
        conditions = _invalid_row_conditions(name)
        reasons = array_compact(
            array(*(when(cond, reason) for reason, cond in conditions.items()))
        )
        return (
            sources[name]
            .filter(any_of(conditions.values()))
            .select(reasons.alias("reasons"), "*")
        )

    return union_with_source(
        {name: select_invalid_rows(name) for name in SOURCE_SCHEMAS}, "source_table"
    )


def find_duplicate_panel_keys(sources: Sources) -> DataFrame:
    """Return the obligation-month keys that occur more than once. `versions` is 1 for exact duplicates."""

    def find_duplicates(name: str) -> DataFrame:
        panel_df = prepare_panel(
            sources[name], OBLIGATION_KEY, "cutoff", _PANEL_VALUES[name]
        )
        versions_df = (
            panel_df.dropna(subset=_PANEL_KEY).groupBy(*panel_df.columns).count()
        )
        keys_df = versions_df.groupBy(*_PANEL_KEY).agg(
            F.sum("count").alias("row_count"), F.count("*").alias("versions")
        )
        return keys_df.filter(col("row_count") > 1).select(
            panel_key(), "row_count", "versions"
        )

    return union_with_source(
        {name: find_duplicates(name) for name in _PANEL_VALUES}, "source_table"
    )


def monthly_coverage(sources: Sources) -> DataFrame:
    """Count rows per source and month, with approximate distinct counts of customers and obligations."""
    monthly_dfs = {
        name: sources[name].select(
            month_start(col(month_col)).alias("data_month"), *OBLIGATION_KEY
        )
        for name, month_col in MONTH_COLUMNS.items()
    }
    return (
        union_with_source(monthly_dfs, "source_table")
        .groupBy("source_table", "data_month")
        .agg(
            F.count("*").alias("row_count"),
            _distinct_estimate("customer_id").alias("customers"),
            _distinct_estimate("obligation_id").alias("obligations"),
        )
    )


def join_coverage(sources: Sources) -> DataFrame:
    """Count rows with no matching payment, customer or score, and the resulting feature rows, per spine and month."""
    spines_df = union_with_source(
        {name: sources[name] for name in ("train_spine", "score_spine")}, "spine"
    )
    customers_df = (
        sources["customer_snapshots"]
        .select("customer_id")
        .distinct()
        .withColumn("known", lit(True))
    )
    matches_df = _count_matches_by_customer(spines_df, sources, ["spine"]).join(
        customers_df, "customer_id", "left"
    )
    matched_rows = when(col("known"), col("with_history")).otherwise(0)
    inner_rows = when(col("known"), col("inner_rows")).otherwise(0)
    feature_rows = when(col("spine") == "train_spine", inner_rows).otherwise(
        col("left_rows")
    )
    return matches_df.groupBy("spine", "period").agg(
        F.sum("spine_rows").alias("spine_rows"),
        F.sum("without_payment").alias("without_payment"),
        F.sum(when(col("known"), 0).otherwise(col("spine_rows"))).alias(
            "without_customer"
        ),
        F.sum("without_score").alias("without_score"),
        F.sum(matched_rows).alias("fully_matched"),
        F.sum(feature_rows).alias("feature_rows"),
    )


def snapshot_leakage(sources: Sources) -> DataFrame:
    """Count the training rows in each month whose customer profile is dated after that month."""
    profile_month = month_from_parts(col("snapshot_year"), col("snapshot_month")).alias(
        "profile_month"
    )
    profiles_df = get_latest_profiles(sources["customer_snapshots"]).select(
        "customer_id", profile_month
    )
    matches_df = _count_matches_by_customer(sources["train_spine"], sources).filter(
        col("inner_rows") > 0
    )
    row_count = col("inner_rows")
    is_future = col("profile_month") > col("period")
    return (
        matches_df.join(profiles_df, "customer_id")
        .groupBy("period")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(is_future, row_count).otherwise(0)).alias("future_rows"),
            count_if(is_future).alias("future_customers"),
            F.sum(when(col("profile_month").isNull(), row_count).otherwise(0)).alias(
                "undated_rows"
            ),
            F.max(when(is_future, months_between("profile_month", "period")))
            .cast("int")
            .alias("max_months_ahead"),
        )
    )


def _distinct_estimate(col_name: str) -> Column:
    """Return an approximate distinct count aggregate that depends only on the set of input values.

    An unmerged HLL sketch is sensitive to input order, so the sketch is merged with itself.
    """
    sketch = hll_sketch_agg(col_name, _SKETCH_BITS)
    return hll_sketch_estimate(hll_union(sketch, sketch))


def _count_matches_by_customer(
    spine_df: DataFrame, sources: Sources, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the row counts that joining payments and scores would produce, per customer and month.

    Only per-key counts are joined, which avoids fan-out from duplicates and skew from hot keys.
    """
    prepared_df = prepare_spine(spine_df, "period")
    months = get_months_to_read(prepared_df, sources["payments"])

    def count_by_key(name: str) -> DataFrame:
        panel_df = prepare_panel(sources[name], OBLIGATION_KEY, "cutoff", (), months)
        return panel_df.groupBy(*_PANEL_KEY).agg(F.count("*").alias(name))

    keys_df = prepared_df.groupBy(*group_cols, "period", *_PANEL_KEY).count()
    joined_df = keys_df.join(count_by_key("payments"), _PANEL_KEY, "left").join(
        count_by_key("obligation_scores"), _PANEL_KEY, "left"
    )
    row_count = col("count")
    payment_count = col("payments")
    score_count = col("obligation_scores")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, row_count).otherwise(0))

    return joined_df.groupBy(*group_cols, "period", "customer_id").agg(
        F.sum(row_count).alias("spine_rows"),
        count_rows_where(payment_count.isNull()).alias("without_payment"),
        count_rows_where(score_count.isNull()).alias("without_score"),
        count_rows_where(payment_count.isNotNull() & score_count.isNotNull()).alias(
            "with_history"
        ),
        F.sum(zeroifnull(row_count * payment_count * score_count)).alias("inner_rows"),
        F.sum(
            row_count * coalesce(payment_count, lit(1)) * coalesce(score_count, lit(1))
        ).alias("left_rows"),
    )


def _invalid_row_conditions(source: str) -> dict[str, Column]:
    columns = SOURCE_SCHEMAS[source].names
    if source in MONTH_COLUMNS:
        month = month_start(col(MONTH_COLUMNS[source]))
    else:
        month = month_from_parts(col("snapshot_year"), col("snapshot_month"))
    return {
        "null_id": any_of(
            col(name).isNull() for name in OBLIGATION_KEY if name in columns
        ),
        "bad_month": month.isNull(),
        "bad_label": bad_label() if LABEL in columns else lit(False),
    }


def _count_source_issues(
    source: str, df: DataFrame, count_duplicates: bool
) -> DataFrame:
    invalid_conditions = _invalid_row_conditions(source)
    has_missing = any_of(
        finite(col(name)).isNull() for name in columns_of_type(df.schema, DoubleType)
    )
    conditions = invalid_conditions | {
        "faulty": any_of(invalid_conditions.values()),
        "missing_number": has_missing,
    }
    counts = {"row_count": F.count("*")} | {
        f"{name}_rows": count_if(cond) for name, cond in conditions.items()
    }
    aggregates = [count.alias(name) for name, count in counts.items()]
    if not count_duplicates:
        return df.agg(*aggregates)
    grouped_df = df.groupBy(*_ROW_KEYS.get(source, df.columns)).agg(*aggregates)
    counts_df = grouped_df.withColumn("repeated_rows", col("row_count") - 1)
    return counts_df.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in (*counts, "repeated_rows"))
    )
