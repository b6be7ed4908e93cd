import json
import math
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from offercast import cli
from offercast.ml.families import LOGISTIC
from offercast.ml.registry import ChampionStore, NoModelError
from offercast.plans.gates import GateThresholds, run_with_gates
from offercast.plans.ingest import ingest_deliveries
from offercast.plans.model_inputs import model_frame
from offercast.plans.monthly_run import MonthlyRun, RunConfig, RunStopped, run
from offercast.plans.progress import ProgressTracker
from offercast.queries import runs, short_searches
from offercast.queries.portfolio import Portfolio
from offercast.schemas import OFFER_FEATURES, SOURCE_SCHEMAS
from offercast.sources.csv_files import read_export
from offercast.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, assert_same_table, run_reference_sql


@pytest.fixture(scope="module")
def published(spark, data_dir, tmp_path_factory) -> pa.Table:
    """Return the reference SQL output for the shared landing files, scored with the saved incumbent model."""
    portfolio = Portfolio(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    staging_dir = tmp_path_factory.mktemp("loaded")
    ingest_deliveries(portfolio["landing_files"], warehouse)
    for name in SOURCE_SCHEMAS:
        pq.write_table(warehouse.read(name).toArrow(), staging_dir / f"{name}.parquet")
    pq.write_table(
        portfolio["saved_models"].toArrow(), staging_dir / "saved_models.parquet"
    )
    return run_reference_sql("publish_result", str(staging_dir))


@pytest.fixture
def config(awkward_dir, tmp_path, warehouse) -> RunConfig:
    folders = (f"{tmp_path}/{name}" for name in ("tables", "models", "out"))
    return RunConfig(
        f"{awkward_dir}/landing_files.parquet",
        *folders,
        prefix=warehouse.prefix,
        training=None,
    )


@pytest.fixture
def in_service(spark, awkward_dir, config) -> ChampionStore:
    store = ChampionStore(spark, config.model_folder)
    store.promote(Portfolio(spark, awkward_dir).incumbent())
    return store


@pytest.mark.parametrize("query", [runs.scoring_run_from_files, runs.restart_run])
def test_scoring_run_publishes_expected_rows(spark, data_dir, published, query):
    assert_same_table(query(spark, data_dir), published)


def test_full_run_publishes_all_rows_with_new_champion(
    spark, data_dir, published, warehouse
):
    rows = short_searches.full_run(spark, data_dir, warehouse).collect()
    assert Counter(row.id for row in rows) == Counter(published["id"].to_pylist())
    assert all(0 <= row.probability <= 1 for row in rows)
    assert all(
        row.label == (row.probability > 0.5) for row in rows if row.probability != 0.5
    )

    baseline_df = model_frame(warehouse.read("training_table")).selectExpr(
        "avg(int(int(p_propensity > 0.5) = label))"
    )
    assert (
        warehouse.read("training_report").filter("champion").first().accuracy
        >= baseline_df.first()[0]
    )
    scores_df = (
        warehouse.read("predictions")
        .select(*OFFER_FEATURES.features, "prediction", "probability")
        .distinct()
    )
    assert (
        scores_df.count()
        == scores_df.select(*OFFER_FEATURES.features).distinct().count()
    )
    export_df = read_export(
        spark,
        f"{warehouse.location('exports')}/submission",
        warehouse.read("submission").schema,
    )
    assert_same_rows(export_df, [row[:2] for row in rows])


def test_run_from_tables_promotes_only_better_model_and_overwrites_tables(
    spark, awkward_dir, warehouse, tmp_path
):
    def run_pipeline() -> list:
        families = [LOGISTIC.with_grid(k=[2])]
        return runs.run_from_tables(
            spark, awkward_dir, families, warehouse, str(tmp_path)
        ).collect()

    first_rows = run_pipeline()
    first_files = set(Path(warehouse.location("result")).glob("*.parquet"))
    second_rows = run_pipeline()

    assert Counter(row.id for row in first_rows) == Counter(
        run_reference_sql("publish_result", awkward_dir)["id"].to_pylist()
    )
    ((incumbent_score, champion_score, promoted),) = {row[3:] for row in first_rows}
    assert champion_score >= incumbent_score
    assert ChampionStore(spark, str(tmp_path)).version() == 1 + promoted
    assert_same_rows(
        second_rows,
        [(*row[:3], champion_score, champion_score, False) for row in first_rows],
    )
    assert first_files
    assert not any(file.exists() for file in first_files)


def test_table_name_and_sql_query_inputs_produce_same_scores(
    spark, config, in_service, awkward_dir
):
    spark.createDataFrame(
        run_reference_sql("scoring_table", awkward_dir)
    ).createOrReplaceTempView("to_score")
    for scoring_input in ("to_score", "SELECT * FROM to_score"):
        result_df = run(
            spark, replace(config, sources=None, scoring_input=scoring_input)
        )
        assert_same_table(result_df, run_reference_sql("publish_result", awkward_dir))
    with pytest.raises(ValueError, match="income"):
        run(
            spark,
            replace(
                config,
                sources=None,
                scoring_input="SELECT * EXCEPT (income) FROM to_score",
            ),
        )


def test_trial_run_samples_half_of_customers_with_all_their_rows(
    spark, data_dir, published
):
    def count_ids_by_customer(ids) -> dict[str, Counter]:
        counts = {}
        for published_id in filter(None, ids):
            counts.setdefault(published_id.partition("#")[0], Counter())[
                published_id
            ] += 1
        return counts

    population = count_ids_by_customer(published["id"].to_pylist())
    sampled = count_ids_by_customer(
        row.id for row in runs.trial_run(spark, data_dir).collect()
    )
    assert all(ids == population[customer] for customer, ids in sampled.items())
    assert abs(len(sampled) - len(population) / 2) <= 2.5 * math.sqrt(len(population))


def test_stopped_run_raises_and_skips_completed_steps_on_resume(
    spark, config, in_service
):
    config = replace(config, run_id="march")
    with pytest.raises(RunStopped, match="after step submission"):
        run(spark, config, stop_after="submission")
    assert not MonthlyRun(spark, config).is_complete()
    written_files = set(Path(config.table_folder).rglob("*.parquet"))
    stale_file = Path(config.output_folder, "result", "part-left-over.csv")
    stale_file.parent.mkdir()
    stale_file.write_text("id,label,probability\nstale,1,0.9\n")

    result_df = run(spark, config)
    assert all(file.exists() for file in written_files)
    assert_same_rows(
        result_df.drop("probability"), MonthlyRun(spark, config).export("submission")
    )


def test_progress_is_invalidated_when_another_run_starts(spark, tmp_path):
    tracker = ProgressTracker(spark, str(tmp_path), "ours")
    other_tracker = ProgressTracker(spark, str(tmp_path), "theirs")
    tracker.record("ingest")
    assert (tracker.finished(), other_tracker.finished()) == ({"ingest"}, set())
    other_tracker.record("started")
    assert tracker.finished() == set()


def test_scoring_without_model_raises_clear_error(spark, config):
    with pytest.raises(NoModelError, match="train one first"):
        run(spark, config)


@pytest.mark.parametrize(
    ("limits", "gate"),
    [
        (GateThresholds(max_rejected_file_share=0), "inputs"),
        (
            GateThresholds(max_faulty_row_share=0.5, min_matched_payment_share=1),
            "execution",
        ),
    ],
)
def test_run_stops_at_first_failed_gate(spark, config, in_service, limits, gate):
    result = run_with_gates(spark, config, limits)
    assert result.failed_gate == list(result.checks)[-1] == gate
    assert {
        row.status
        for row in result.report(spark).filter("gate = 'plausibility'").collect()
    } == {"not reached"}
    assert not Path(config.output_folder).exists()


def test_failed_gate_preserves_existing_tables_and_allows_resume(
    spark, config, in_service
):
    config = replace(config, run_id="march")
    names = ("payments", "predictions")
    tables = MonthlyRun(spark, config).tables
    lenient_limits = GateThresholds(max_faulty_row_share=0.5)
    for name in names:
        tables.replace(name, spark.range(1))

    assert (
        run_with_gates(
            spark, config, replace(lenient_limits, max_offered_share=0)
        ).failed_gate
        == "plausibility"
    )
    assert [tables.read(name).count() for name in names] == [1, 1]
    pending_files = set(Path(config.table_folder).glob("*/*_pending_*/*.parquet"))

    assert run_with_gates(spark, config, lenient_limits).failed_gate is None
    assert all(tables.read(name).count() > 1 for name in names)
    assert (
        pending_files
        == set(Path(config.table_folder).glob("*/*_pending_*/*.parquet"))
        != set()
    )
    assert in_service.version() == 1


def test_step_error_fails_execution_gate(spark, config):
    result = run_with_gates(spark, config, GateThresholds(max_faulty_row_share=0.5))
    assert result.failed_gate == "execution"
    assert "no model is saved" in result.checks["execution"][0].name


def test_shared_dataset_passes_all_gates(spark, data_dir):
    report = runs.gated_run(spark, data_dir, families=[LOGISTIC]).collect()
    assert {(row.gate, row.status, row.published) for row in report} == {
        (gate, "passed", True) for gate in ("inputs", "execution", "plausibility")
    }


def test_exit_code_reflects_whether_exports_were_published(
    config, in_service, tmp_path
):
    (tmp_path / "run.json").write_text(json.dumps(vars(config)))
    args = [f"{tmp_path}/run.json", "--run-id", "march", "--percent", "60"]

    assert cli.main([*args, "--stop-after", "ingest"]) == 1
    assert cli.main(args) == 0
    assert {folder.name for folder in Path(config.output_folder).iterdir()} == {
        "submission",
        "result",
    }
