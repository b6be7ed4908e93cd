"""Tests for streaming jobs: crash recovery and long-running behaviour."""

import pytest
from pyspark.errors import StreamingQueryException
from offercast.ml.models import LogisticModel
from offercast.operators.combining import split_randomly
from offercast.queries.portfolio import Portfolio
from offercast.queries.streams import stream_retrain_and_promote
from offercast.schemas import OFFER_FEATURES
from offercast.streaming.ingest import FileIngest
from offercast.streaming.job import MICRO_BATCH, BatchTable, StreamingJob
from offercast.streaming.profiles import LatestProfiles
from offercast.streaming.replay import Inbox, feed
from offercast.streaming.scoring import SpineScorer
from tests.comparing import assert_same_rows, assert_same_table, run_reference_sql
from tests.samples import table

NEVER = LogisticModel(-5.0, (), ())
ALWAYS = LogisticModel(5.0, (), ())


@pytest.fixture
def data(spark, awkward_dir) -> Portfolio:
    return Portfolio(spark, awkward_dir)


def replay_with_crash_before_commit(job: StreamingJob, *tables) -> None:
    """Crash the job after the first batch is written but before Spark commits it, so it is replayed on restart."""
    first_splits, second_splits = zip(
        *(split_randomly(df, 2) for df in tables), strict=True
    )
    original_store = job.store

    def store_then_fail(batch, batch_id):
        original_store(batch, batch_id)
        raise RuntimeError("made-up crash")

    job.store = store_then_fail
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        feed(job, *first_splits)
    job.store = original_store
    feed(job, *second_splits)


def test_files_are_ingested_exactly_once(spark, data, tmp_path):
    job = FileIngest(spark, str(tmp_path), "payments")
    replay_with_crash_before_commit(job, data["landing_files"])
    keys = ["customer_id", "obligation_id", "cutoff"]
    assert_same_rows(job.records.read().select(*keys), data["payments"].select(*keys))
    assert [row.status for row in job.rejected.read().collect()] == ["unreadable"]


def test_snapshots_are_counted_exactly_once(spark, data, tmp_path):
    job = LatestProfiles(spark, str(tmp_path))
    replay_with_crash_before_commit(job, data["customer_snapshots"])
    assert_same_table(
        job.profiles.read(), run_reference_sql("counted_latest_snapshot", data.folder)
    )


@pytest.mark.parametrize("partition_by", [(), ("side",)])
def test_long_history_is_read_from_few_files_after_failed_compaction(
    spark, tmp_path, partition_by
):
    history = BatchTable(spark, str(tmp_path), partition_by, fan_in=2)
    batches = [[], [], *([("left", number)] * 2 for number in range(2, 7))]
    for batch_id, rows in enumerate(batches):
        history.write(
            batch_df := table("side string, number int", rows).coalesce(1), batch_id
        )
    (tmp_path / "_runs" / "0-3").mkdir(parents=True)
    (tmp_path / "_runs" / "0-3" / "half-written.parquet").write_bytes(b"PAR1")

    for num_batches in (0, 2, 7, 7):
        assert_same_rows(
            history.read_first(num_batches, batch_df.schema),
            sum(batches[:num_batches], []),
        )
    assert len(history.read_first(7, batch_df.schema).inputFiles()) == 3
    assert history.read(batch_df.schema).count() == 10


def test_running_scorer_switches_to_new_champion(spark, data, tmp_path):
    fill_values = dict.fromkeys(OFFER_FEATURES.numeric, 0.0) | dict.fromkeys(
        OFFER_FEATURES.categorical, ""
    )
    job = SpineScorer(
        f"{tmp_path}/job", data.history, fill_values, data.champion_store(NEVER)
    )
    inbox = Inbox(spark, f"{tmp_path}/inbox", data["score_spine"].schema)
    first_df, second_df = (
        split_df.coalesce(1) for split_df in split_randomly(data["score_spine"], 2)
    )

    inbox.deliver(first_df)
    query = job.start(inbox.stream(), every="100 milliseconds")
    try:
        query.processAllAvailable()
        job.champions.promote(ALWAYS)
        inbox.deliver(second_df)
        query.processAllAvailable()
    finally:
        query.stop()

    predictions = job.predictions.read()
    assert predictions.count() == data.scoring_table().count()
    assert_same_rows(
        predictions.select(MICRO_BATCH, "model_version", "prediction").distinct(),
        [(0, 1, 0), (1, 2, 1)],
    )
