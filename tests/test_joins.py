import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from offercast.operators import panel
from offercast.operators.panel import latest_per_key
from offercast.operators.skew import (
    find_hot_keys,
    find_hot_keys_of_each,
    salted_join,
    salt_hot_keys,
)
from offercast.plans.feature_tables import History, scoring_table, training_table
from offercast.plans.quality import count_quality_issues
from offercast.queries import monitoring
from offercast.queries.portfolio import Portfolio
from offercast.session import SMALL_INPUT_BYTES
from offercast.streaming.pairing import PaymentStreamJoin
from tests.comparing import assert_same_rows, assert_same_table, run_reference_sql
from tests.samples import source, table

pytestmark = pytest.mark.usefixtures("spark")

OBLIGATION_KEY = {"customer_id": 1, "obligation_id": 10}


def history(
    payments=(), scores=(), snapshots=({"snapshot_id": 1, "customer_id": 1},)
) -> History:
    inputs = {
        "payments": payments,
        "obligation_scores": scores,
        "customer_snapshots": snapshots,
    }
    return History.of({name: source(name, rows) for name, rows in inputs.items()})


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(as_if_large, how):
    rng = random.Random(1)

    def make_skewed_df(value_col: str, hot_keys: list[tuple]):
        keys = [
            (rng.choice([*range(20), None]), rng.choice("ab")) for _ in range(60)
        ] + hot_keys * 35
        return table(
            f"id int, kind string, {value_col} int",
            [(*key, rng.randrange(3)) for key in keys],
        )

    left_df = make_skewed_df("x", [(1, "a"), (2, "a"), (None, "a"), (50, "a")])
    right_df = make_skewed_df("y", [(2, "a"), (3, "b"), (None, "a"), (60, "a")])
    keys = ["id", "kind"]
    hot_left = find_hot_keys(left_df, keys)
    hot_right = find_hot_keys(right_df, keys)

    assert set(hot_left) == {(1, "a"), (2, "a"), (None, "a"), (50, "a")}
    assert_same_rows(
        salted_join(left_df, right_df, keys, how, hot_left, hot_right),
        left_df.join(right_df, keys, how),
    )


def test_finds_hot_keys_for_multiple_joins(as_if_large):
    df = table(
        "id int, kind string",
        [(1, "a")] * 25 + [(2, str(n)) for n in range(15)] + [(1, None)] * 11,
    )
    assert find_hot_keys_of_each(df, [("id",), ("id", "kind"), ("id",)]) == {
        ("id",): {(1,): 4, (2,): 2},
        ("id", "kind"): {(1, "a"): 3, (1, None): 2},
    }


@pytest.mark.parametrize("crowded_side", ["left", "right"])
def test_salted_join_spreads_duplicates_across_partitions(
    spark, as_if_large, configure, crowded_side
):
    skewed_df = spark.range(0, 3000, numPartitions=60).select(
        (col("id") % 3 * col("id")).alias("key")
    )
    lookup_df = spark.range(6000).select(
        col("id").alias("key"), lit("x").alias("value")
    )
    left_df, right_df = (
        (skewed_df, lookup_df) if crowded_side == "left" else (lookup_df, skewed_df)
    )
    joined_df = salted_join(
        left_df,
        right_df,
        ["key"],
        "left",
        find_hot_keys(left_df, ["key"]),
        find_hot_keys(right_df, ["key"]),
    )

    configure({"spark.sql.adaptive.enabled": "false"})
    partition_ids = [
        row.task
        for row in joined_df.withColumn("task", spark_partition_id()).collect()
        if row.key == 0
    ]
    assert len(partition_ids) == 1000
    assert max(map(partition_ids.count, set(partition_ids))) < 400


def test_salting_splits_hundreds_of_hot_keys(spark, as_if_large):
    df = spark.range(12_000).withColumn("key", col("id") % 300)
    salted_df = salt_hot_keys(df, ["key"], find_hot_keys(df, ["key"]), "piece")
    assert salted_df.groupBy("key", "piece").count().agg(F.max("count")).first()[0] < 25


def test_latest_per_key_keeps_whole_row_and_ranks_nulls_lowest():
    versions = [
        (1, 2023, 9, 1, "old"),
        (1, 2023, 10, 2, None),
        (1, None, 12, 3, "undated"),
    ]
    versions += [
        (2, None, None, 4, "first"),
        (2, None, None, 5, "second"),
        (2, None, None, 5, "second"),
    ]
    df = table("id int, year int, month int, serial int, note string", versions)
    assert_same_rows(
        latest_per_key(df, ["id"], ["year", "month", "serial"]),
        [versions[1], versions[4]],
    )


def test_history_join_matches_only_previous_month(any_size):
    spine_df = source("train_spine", [OBLIGATION_KEY | {"period": 202308, "label": 1}])
    payments = [
        OBLIGATION_KEY | {"cutoff": 20230630},
        OBLIGATION_KEY | {"cutoff": 20230831},
    ]
    partial_history = history(
        payments, [OBLIGATION_KEY | {"cutoff": 202307, "batch": 2}]
    )

    assert training_table(spine_df, partial_history).isEmpty()
    (row,) = scoring_table(spine_df, partial_history).collect()
    assert (row.panel_key, row.period, row.payment_month, row.batch) == (
        "1#10#2023-07-01",
        date(2023, 8, 1),
        None,
        2,
    )


def test_duplicate_history_fans_out_and_null_keys_do_not_match():
    rows = [OBLIGATION_KEY, OBLIGATION_KEY, {"customer_id": 1}]
    panel = [row | {"cutoff": 20231231} for row in rows]
    spine_df = source("train_spine", [row | {"period": 202401} for row in rows[1:]])

    assert [
        row.panel_key
        for row in training_table(spine_df, history(panel, panel)).collect()
    ] == ["1#10#2023-12-01"] * 4
    assert scoring_table(spine_df, history(panel, panel, snapshots=[])).count() == 5


def test_large_history_uses_predicate_pushdown_and_column_pruning(
    spark, data_dir, as_if_large, capsys
):
    plan = get_query_plan(Portfolio(spark, data_dir).scoring_table(), capsys)
    filters = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert sum("GreaterThanOrEqual(cutoff," in line for line in filters) == 2
    assert "remarks" not in plan
    assert "loaded_at" not in plan


@pytest.mark.parametrize(
    ("query", "panels"),
    [
        (monitoring.upstream_score_benchmark, 1),
        (monitoring.join_coverage, 2),
        (monitoring.snapshot_leakage, 2),
    ],
)
def test_reports_push_down_month_filters(
    spark, awkward_dir, as_if_large, capsys, query, panels
):
    report_df = query(spark, awkward_dir)
    filters = [
        line
        for line in get_query_plan(report_df, capsys).splitlines()
        if line.startswith("PushedFilters")
    ]
    assert sum("GreaterThanOrEqual(cutoff," in line for line in filters) == panels


def test_spine_filters_are_pushed_down_through_salted_join(
    spark, awkward_dir, as_if_large, capsys
):
    plan = get_query_plan(Portfolio(spark, awkward_dir).model_frame(), capsys)
    (filters,) = (
        line
        for line in plan.splitlines()
        if line.startswith("PushedFilters") and "In(label" in line
    )
    assert "_left_salt" in plan
    assert "IsNotNull(customer_id)" in filters
    assert "IsNotNull(obligation_id)" in filters


def test_quality_counts_prune_long_text_columns(spark, awkward_dir, capsys):
    portfolio = Portfolio(spark, awkward_dir)
    assert "remarks" not in get_query_plan(count_quality_issues(portfolio), capsys)
    assert "hashpartitioning" not in get_query_plan(
        count_quality_issues(portfolio, repeats=False), capsys
    )


def test_small_micro_batch_broadcasts_keys_to_filter_large_history(
    spark, data_dir, tmp_path, configure, capsys
):
    class PlanPrinter:
        def write(self, df, batch_id: int) -> None:
            df.explain("formatted")

    portfolio = Portfolio(spark, data_dir)
    job = PaymentStreamJoin(spark, str(tmp_path))
    job.store(job.transform(portfolio["train_spine"], portfolio["payments"]), 0)
    configure(
        {SMALL_INPUT_BYTES.key: "30000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    job.pairs = PlanPrinter()
    job.store(
        job.transform(
            portfolio["train_spine"].limit(3), portfolio["payments"].limit(2)
        ),
        1,
    )
    assert capsys.readouterr().out.count("BroadcastHashJoin LeftSemi") == 2


def test_small_spine_filters_large_history_before_shuffle(
    spark, data_dir, configure, capsys
):
    spine_bytes = Path(data_dir, "score_spine.parquet").stat().st_size
    configure(
        {
            SMALL_INPUT_BYTES.key: str(2 * spine_bytes),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    scoring_df = Portfolio(spark, data_dir).scoring_table()
    assert get_query_plan(scoring_df, capsys).count("BroadcastHashJoin LeftSemi") == 3
    assert_same_table(scoring_df, run_reference_sql("scoring_table", data_dir))


def test_feature_table_plan_uses_equi_joins_and_no_python_udfs(
    spark, data_dir, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_query_plan(Portfolio(spark, data_dir).training_table(), capsys)
    # One shuffle for each of the four inputs, plus one to repartition from customer to obligation month.
    assert plan.count(") Exchange") == 5
    assert not any(
        operator in plan for operator in ("Python", "Cartesian", "NestedLoop")
    )


def test_reused_history_caches_hot_keys_per_month(as_if_large, monkeypatch, capsys):
    results = []
    monkeypatch.setattr(
        panel,
        "find_hot_keys",
        lambda *args: results.append(find_hot_keys(*args)) or results[-1],
    )
    reused_history = history(
        [OBLIGATION_KEY | {"cutoff": 20240131}] * 25
        + [OBLIGATION_KEY | {"cutoff": 20240229}]
    ).for_reuse()

    for period, expected_count, expected_calls in [
        (202402, 26, 2),
        (202403, 2, 4),
        (202402, 26, 4),
    ]:
        spine_df = source(
            "score_spine",
            [OBLIGATION_KEY | {"period": period}, {"customer_id": 2, "period": period}],
        )
        joined_df = scoring_table(spine_df, reused_history)
        assert (joined_df.count(), len(results)) == (expected_count, expected_calls)
        assert ("_right_salt" in get_query_plan(joined_df, capsys)) == (
            period == 202402
        )
