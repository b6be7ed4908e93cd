import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from offercast.operators.combining import split_randomly, split_by_range, union_tables
from offercast.operators.numbering import number_rows
from offercast.operators.sampling import (
    holdout_split,
    sample_percent,
    assign_stratified_folds,
)
from offercast.queries import preparation
from offercast.queries.portfolio import Portfolio
from offercast.schemas import SOURCE_SCHEMAS
from tests.comparing import assert_same_rows, table_to_rows
from tests.samples import table

pytestmark = pytest.mark.usefixtures("spark")


def assert_folds_balanced(labels_and_folds, num_folds: int) -> None:
    sizes = Counter(labels_and_folds)
    for label in {label for label, _ in sizes}:
        counts = [sizes[label, fold] for fold in range(num_folds)]
        assert max(counts) - min(counts) <= 1
    assert {fold for _, fold in sizes} == set(range(num_folds))


@pytest.mark.parametrize("percent", [0, 101, -5, 12.5, "50", True])
def test_sample_rejects_invalid_percent(spark, percent):
    with pytest.raises(ValueError, match="whole number from 1 to 100"):
        sample_percent(spark.range(1), ["id"], percent)


def test_null_keys_are_kept_only_in_full_sample():
    df = table("id bigint", [(None,)])
    assert [sample_percent(df, ["id"], percent).count() for percent in (99, 100)] == [
        0,
        1,
    ]


def test_samples_are_nested_and_keep_all_rows_per_customer(spark, data_dir):
    portfolio = Portfolio(spark, data_dir)
    row_counts = Counter(
        row[0]
        for name in SOURCE_SCHEMAS
        for row in table_to_rows(portfolio[name].select("customer_id").dropna())
    )
    report = preparation.percent_sample(spark, data_dir).collect()

    assert {row.customer_id: row.total_rows for row in report} == row_counts
    assert all(
        (at_10, at_50) in {(0, 0), (0, total), (total, total)}
        for _, total, at_10, at_50 in report
    )
    for column, rate in (("rows_at_10", 0.1), ("rows_at_50", 0.5)):
        num_sampled = sum(row[column] > 0 for row in report)
        assert (
            abs(num_sampled - rate * len(row_counts))
            <= 5 * math.sqrt(len(row_counts) * rate * (1 - rate)) + 1
        )


def test_holdout_split_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(500)
    assert_same_rows(
        holdout_split(df.repartition(7), ["id"]), holdout_split(df, ["id"])
    )
    assert (
        holdout_split(df, ["id"], seed=1).collect()
        != holdout_split(df, ["id"]).collect()
    )


def test_folds_are_balanced_and_independent_of_partitioning(request):
    values = (
        [(number, int(number % 7 == 0)) for number in range(200)]
        + [(3, 0)] * 101
        + [(None, None)] * 3
    )
    df = table("id int, label int", values)
    baseline_rows = assign_stratified_folds(df, "label", 4).collect()
    request.getfixturevalue("as_if_large")

    assert_same_rows([row[:2] for row in baseline_rows], values)
    assert_folds_balanced([row[1:] for row in baseline_rows], 4)
    assert_same_rows(
        assign_stratified_folds(df.repartition(5), "label", 4), baseline_rows
    )


def test_rows_are_numbered_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = number_rows(spark.range(999, -1, -1), ["id"], "number")
    assert_same_rows(numbered_df, [(number, number + 1) for number in range(1000)])


def test_splits_contain_each_row_exactly_once():
    df = table("id int", [(None,), *((number // 2,) for number in range(60))])
    range_splits = split_by_range(df, col("id"), 3)

    assert_same_rows(union_tables(split_randomly(df, 3)), df)
    assert_same_rows(union_tables(range_splits), df)
    assert [
        tuple(split.agg(F.min("id"), F.max("id")).first()) for split in range_splits
    ] == [(0, 9), (10, 19), (20, 29)]
