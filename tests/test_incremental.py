from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit

from offercast.functions.dates import month_start
from offercast.operators import panel as panels
from offercast.plans import incremental
from offercast.plans.feature_tables import History, training_table
from offercast.plans.incremental import (
    RefreshableTrainingTable,
    merge_snapshots,
    split_by_arrival,
)
from offercast.plans.scoring import backfill_scores
from offercast.queries.portfolio import Portfolio
from offercast.queries.tables import refresh_training_table
from offercast.sources.tables import KeyedTable
from tests.comparing import assert_same_rows
from tests.samples import source, table

pytestmark = pytest.mark.usefixtures("spark")


def list_parquet_files_by_month(table_dir: Path) -> dict[str, set[Path]]:
    return {
        month.name.partition("=")[2]: set(month.rglob("*.parquet"))
        for month in table_dir.glob("*=*")
    }


def test_merge_updates_profile_only_for_newer_snapshot(spark, tmp_path):
    def make_snapshots(*rows):
        columns = ("snapshot_id", "customer_id", "snapshot_year", "income")
        return source(
            "customer_snapshots", [dict(zip(columns, row, strict=True)) for row in rows]
        )

    profiles = KeyedTable(spark, str(tmp_path), ["customer_id"])
    initial_df = make_snapshots(
        (1, 1, 2024, 10.0), (2, 2, 2024, 20.0), (3, None, 2024, 0.0)
    )
    merge_snapshots(profiles, initial_df)
    merge_snapshots(profiles, make_snapshots((4, 1, 2025, None), (5, 3, None, 30.0)))
    merge_snapshots(profiles, make_snapshots((6, 2, 2023, 99.0)))
    merge_snapshots(profiles, initial_df)

    assert profiles.version() == 2
    assert_same_rows(
        profiles.read().select("snapshot_id", "income"),
        [(4, None), (2, 20.0), (5, 30.0)],
    )


@pytest.mark.parametrize("time_type", ["timestamp", "timestamp_ntz"])
def test_arrival_times_are_compared_in_utc(time_type):
    times = [None, datetime(2024, 12, 31, 23, 59), datetime(2025, 1, 1)]
    df = table(f"loaded_at {time_type}", [(time,) for time in times])
    since = datetime(2024, 12, 31, 19, tzinfo=timezone(timedelta(hours=-5)))
    assert [
        part.payments.count() for part in split_by_arrival(History(df, df, df), since)
    ] == [2, 1]


def test_refresh_rewrites_only_affected_buckets(tmp_path):
    keys = [
        {"customer_id": 1, "obligation_id": obligation_id} for obligation_id in (1, 2)
    ]
    panel = [key | {"cutoff": month} for key in keys for month in (202401, 202402)]
    spine_df = source(
        "train_spine",
        [key | {"period": month} for key in keys for month in (202402, 202403)],
    )
    restated = [keys[0] | {"cutoff": 20240229, "paid": 5.0}]

    def make_history(payments, scores) -> History:
        inputs = {
            "payments": payments,
            "obligation_scores": scores,
            "customer_snapshots": [{"customer_id": 1}],
        }
        return History.of({name: source(name, rows) for name, rows in inputs.items()})

    target = RefreshableTrainingTable(spine_df, str(tmp_path))
    target.build(make_history(panel, panel))
    before = list_parquet_files_by_month(tmp_path)
    refreshed_df = target.refresh(
        make_history(panel + restated, panel), make_history(restated, [])
    )

    assert_same_rows(
        refreshed_df.drop("refreshed"),
        training_table(spine_df, make_history(panel + restated, panel)),
    )
    assert [row.panel_key for row in refreshed_df.filter("refreshed").collect()] == [
        "1#1#2024-02-01"
    ] * 2
    assert [
        month
        for month, files in list_parquet_files_by_month(tmp_path).items()
        if files != before[month]
    ] == ["2024-02-01"]
    assert (
        len(list_parquet_files_by_month(tmp_path)["2024-02-01"] & before["2024-02-01"])
        == 1
    )


def test_build_and_refresh_share_history_scans(
    spark, awkward_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(
        panels, "find_hot_keys", hot_keys_spy := Mock(wraps=panels.find_hot_keys)
    )
    monkeypatch.setattr(
        incremental, "stage", stage_spy := Mock(wraps=incremental.stage)
    )
    refresh_training_table(spark, awkward_dir)

    def count_scans(name: str) -> int:
        return sum(
            any(name in file for file in call.args[0].inputFiles())
            for call in stage_spy.call_args_list
        )

    assert hot_keys_spy.call_count == 2
    assert (count_scans("train_spine.parquet"), count_scans("payments.parquet")) == (
        1,
        2,
    )


def test_refresh_handles_null_keys_duplicates_and_new_hot_keys(any_size, tmp_path):
    def make_rows(keys, **columns):
        return [
            {"customer_id": customer, "obligation_id": obligation, **columns}
            for customer, obligation in keys
        ]

    def make_source(name, old_rows, new_rows):
        arrivals_df = source(name, new_rows).withColumn(
            "loaded_at", lit("2025-06-01").cast("timestamp")
        )
        return source(name, old_rows).unionByName(arrivals_df, allowMissingColumns=True)

    null_keys = [(None, 1), (1, None)]
    spine = make_rows(
        [(1, 1), (1, 1), (1, 2), (1, 3), (1, 3), (2, 1), *null_keys], period=202402
    ) + make_rows([(1, 1)], period=13)
    old_rows = make_rows([(1, 1), (1, 3), (2, 1), *null_keys], cutoff=202401)
    new_rows = make_rows(
        [(1, 1), (1, 9), (2, 1), *null_keys, *[(1, 2)] * 25], cutoff=202401
    ) + make_rows([(1, 3)], cutoff=202413)
    sources = {
        "payments": make_source("payments", old_rows, new_rows),
        "obligation_scores": make_source(
            "obligation_scores", old_rows + make_rows([(1, 2)], cutoff=202401), []
        ),
        "customer_snapshots": source("customer_snapshots", [{"customer_id": 1}]),
    }
    history = History.of(sources).for_reuse()
    initial, arrivals = split_by_arrival(history, datetime(2025, 1, 1))

    target = RefreshableTrainingTable(source("train_spine", spine), str(tmp_path))
    assert_same_rows(
        target.build(initial).select("obligation_id", "refreshed"),
        [(1, False), (3, False)] * 2,
    )
    matched = target.affected_by(arrivals)
    recomputed = target.recompute(matched, history)
    for affected in (recomputed, recomputed, matched, None):
        refreshed_df = target.refresh(history, arrivals, affected).select(
            "obligation_id", "refreshed"
        )
        assert_same_rows(
            refreshed_df, [(1, True)] * 4 + [(2, True)] * 25 + [(3, False)] * 2
        )


def test_backfill_overwrites_only_rescored_month(spark, awkward_dir, tmp_path):
    portfolio = Portfolio(spark, awkward_dir)
    spine_df = portfolio["train_spine"]
    args = (portfolio.history, portfolio.incumbent(), str(tmp_path))
    no_history_df = source(
        "train_spine", [{"customer_id": 1, "obligation_id": 1, "period": 199901}]
    )
    initial_rows = backfill_scores(spine_df.union(no_history_df), *args).collect()
    before = list_parquet_files_by_month(tmp_path)
    rescored_df = backfill_scores(
        spine_df.filter(month_start(col("period")) == date(2024, 12, 1)), *args
    )

    assert [row.period for row in initial_rows if row.probability is None] == [
        date(1999, 1, 1)
    ]
    assert_same_rows(rescored_df, initial_rows)
    assert [
        month
        for month, files in list_parquet_files_by_month(tmp_path).items()
        if files != before[month]
    ] == ["2024-12-01"]
