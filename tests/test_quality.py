from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from offercast.plans import quality
from offercast.queries.monitoring import approx_panel_counts
from offercast.queries.portfolio import Portfolio
from offercast.schemas import MONTH_COLUMNS, SOURCE_SCHEMAS
from tests.comparing import assert_same_rows, table_to_rows
from tests.samples import source


@pytest.fixture
def no_rows(spark) -> dict:
    return {name: source(name, []) for name in SOURCE_SCHEMAS}


def test_schema_check_rejects_missing_and_mistyped_columns(no_rows):
    quality.check_schemas(no_rows)
    payments_df = no_rows["payments"].withColumn("paid", lit("7")).drop("cutoff")
    with pytest.raises(
        ValueError,
        match="payments: cutoff should be bigint but is absent; paid should be double",
    ):
        quality.check_schemas(no_rows | {"payments": payments_df})


def test_invalid_rows_are_reported_with_all_reasons(no_rows):
    valid = {"customer_id": 1, "obligation_id": 2, "period": 202401, "label": 0}
    spine_df = source(
        "train_spine",
        [valid, valid | {"label": 9}, {"customer_id": 3, "period": 202413, "label": 1}],
    )
    snapshots_df = source(
        "customer_snapshots",
        [{"customer_id": 4, "snapshot_year": 2024, "snapshot_month": 0}] * 2,
    )
    invalid_df = quality.find_invalid_rows(
        no_rows | {"train_spine": spine_df, "customer_snapshots": snapshots_df}
    )

    expected = [
        ("train_spine", ["bad_label"], 1),
        ("train_spine", ["null_id", "bad_month"], 3),
    ]
    expected += [("customer_snapshots", ["bad_month"], 4)] * 2
    assert_same_rows(
        invalid_df.select("source_table", "reasons", "customer_id"), expected
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    portfolio = Portfolio(spark, data_dir)
    groups = defaultdict(list)
    for name, column in MONTH_COLUMNS.items():
        for raw_month, *ids in table_to_rows(
            portfolio[name].select(column, "customer_id", "obligation_id")
        ):
            digits = str(raw_month)
            is_valid = (
                digits.isdigit() and len(digits) >= 6 and 1 <= int(digits[4:6]) <= 12
            )
            groups[
                name, date(int(digits[:4]), int(digits[4:6]), 1) if is_valid else None
            ].append(ids)

    counts = approx_panel_counts(spark, data_dir).collect()
    assert {row[:2]: row.row_count for row in counts} == {
        key: len(rows) for key, rows in groups.items()
    }
    for row in counts:
        for estimate, ids in zip(
            row[3:], zip(*groups[row[:2]], strict=True), strict=True
        ):
            exact_count = len(set(ids) - {None})
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_distinct_counts_ignore_duplicates_and_row_order(spark, no_rows):
    def get_counts(df) -> list:
        columns = {
            "customer_id": col("id") % 2_000,
            "obligation_id": col("id"),
            "cutoff": lit(202401),
        }
        report_df = quality.monthly_coverage(
            no_rows | {"payments": df.withColumns(columns)}
        )
        return report_df.select("customers", "obligations").collect()

    unique_df = spark.range(0, 30_000, numPartitions=1)
    duplicated_df = (
        spark.range(29_999, -1, -1, numPartitions=1).union(unique_df).coalesce(1)
    )
    assert (
        get_counts(unique_df)
        == get_counts(duplicated_df)
        == get_counts(unique_df.union(unique_df).repartition(40))
    )
