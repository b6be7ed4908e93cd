"""End-to-end pipeline runs, including publishing. A new warehouse or model folder is created if none is given."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offercast.ml.families import DEFAULT_FAMILIES, LOGISTIC, ModelFamily
from offercast.plans.gates import GateThresholds, run_with_gates
from offercast.plans.monthly_run import RunConfig, RunStopped, run
from offercast.plans.training import TrainingConfig
from offercast.queries.portfolio import Portfolio
from offercast.sources.folders import new_temp_path
from offercast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def full_run(
    spark: SparkSession,
    data_dir: str,
    families: Sequence[ModelFamily] = DEFAULT_FAMILIES,
    warehouse: Warehouse | None = None,
    model_folder: str | None = None,
) -> DataFrame:
    """Ingest, build both feature tables, select a champion, score, publish and return the result export."""
    return run(
        spark,
        _build_run_config(
            Portfolio(spark, data_dir),
            TrainingConfig(families),
            warehouse,
            model_folder,
        ),
    )


def trial_run(
    spark: SparkSession,
    data_dir: str,
    percent: int = 50,
    families: Sequence[ModelFamily] = (LOGISTIC,),
) -> DataFrame:
    """Smoke-test every pipeline step on a sample of customers before scheduling the full run."""
    return run(
        spark,
        replace(
            _build_run_config(Portfolio(spark, data_dir), TrainingConfig(families)),
            percent=percent,
        ),
    )


def gated_run(
    spark: SparkSession,
    data_dir: str,
    limits: GateThresholds | None = None,
    families: Sequence[ModelFamily] = DEFAULT_FAMILIES,
    warehouse: Warehouse | None = None,
    model_folder: str | None = None,
) -> DataFrame:
    """Run the full pipeline with the three approval gates and report the check results and where it stopped."""
    config = _build_run_config(
        Portfolio(spark, data_dir), TrainingConfig(families), warehouse, model_folder
    )
    return run_with_gates(spark, config, limits).report(spark)


def run_from_tables(
    spark: SparkSession,
    data_dir: str,
    families: Sequence[ModelFamily] = DEFAULT_FAMILIES,
    warehouse: Warehouse | None = None,
    model_folder: str | None = None,
) -> DataFrame:
    """Write both feature tables, train and score from SQL queries on them, and return the result export.

    Each row also includes the incumbent's and champion's holdout F1 and whether a new model was promoted.
    """
    data = Portfolio(spark, data_dir)
    warehouse = warehouse or Warehouse(spark, new_temp_path(spark, "tables"))
    warehouse.replace("training_table", data.training_table())
    warehouse.replace("scoring_table", data.scoring_table())
    config = replace(
        _build_run_config(
            data,
            TrainingConfig(families),
            warehouse,
            data.champion_store(data.incumbent(), model_folder).folder,
        ),
        sources=None,
        training_input=f"SELECT * FROM {warehouse.table_name('training_table')}",
        scoring_input=f"SELECT * FROM {warehouse.table_name('scoring_table')}",
    )
    result_df = run(spark, config)

    report_df = warehouse.read("training_report")
    incumbent_f1, champion_f1 = (
        report_df.filter(cond).first().weighted_f1
        for cond in ("position = 0", "champion")
    )
    comparison = {
        "incumbent_f1": incumbent_f1,
        "champion_f1": champion_f1,
        "promoted": champion_f1 > incumbent_f1,
    }
    return result_df.withColumns(
        {name: lit(value) for name, value in comparison.items()}
    )


def scoring_run_from_files(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    model_folder: str | None = None,
) -> DataFrame:
    """Run the pipeline from ingestion to export with the serving model, without retraining."""
    return run(
        spark,
        _build_run_config(Portfolio(spark, data_dir), None, warehouse, model_folder),
    )


def restart_run(
    spark: SparkSession,
    data_dir: str,
    stops: Sequence[str] = ("scoring_table", "submission"),
) -> DataFrame:
    """Test recovery by stopping a scoring run after each step in `stops` and resuming it until it completes."""
    config = replace(
        _build_run_config(Portfolio(spark, data_dir), training=None), run_id="rehearsal"
    )
    for step in stops:
        try:
            run(spark, config, stop_after=step)
        except RunStopped as exc:
            log.info("%s; starting it again", exc)
    return run(spark, config)


def _build_run_config(
    data: Portfolio,
    training: TrainingConfig | None,
    warehouse: Warehouse | None = None,
    model_folder: str | None = None,
) -> RunConfig:
    """Build the run config. For scoring-only runs, seed an empty champion store with the saved incumbent."""
    warehouse = warehouse or Warehouse.fresh(data.spark)
    return RunConfig(
        sources=data.path("landing_files"),
        table_folder=warehouse.folder,
        namespace=warehouse.namespace,
        prefix=warehouse.prefix,
        model_folder=data.champion_store(
            None if training else data.incumbent(), model_folder
        ).folder,
        output_folder=warehouse.location("exports"),
        training=training,
    )
