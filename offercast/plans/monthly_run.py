"""End-to-end monthly pipeline: ingestion, feature tables, model selection, scoring and publishing."""

import hashlib
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offercast.ml.registry import ChampionStore
from offercast.operators.sampling import require_percent, sample_percent
from offercast.plans import publishing
from offercast.plans.feature_tables import (
    History,
    get_latest_profiles,
    scoring_table,
    training_table,
)
from offercast.plans.ingest import Headers, ingest_deliveries, ingest_paths
from offercast.plans.model_inputs import model_frame, excluded_rows_report
from offercast.plans.progress import ProgressTracker
from offercast.plans.run_reports import REPORTS, FinishedRun
from offercast.plans.scoring import predict
from offercast.plans.training import TrainingConfig, train_and_promote
from offercast.schemas import SOURCE_SCHEMAS
from offercast.sources.csv_files import read_export
from offercast.sources.warehouse import Warehouse, read_table_or_query

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunConfig:
    """Configuration for a monthly run.

    Attributes:
        sources: The path of a Parquet table of delivered files, or a .csv or .xlsx path for each source. If None,
            ingestion and joins are skipped, and the run starts from `training_input` and `scoring_input`.
        table_folder: Storage location for the tables, which are named `namespace.prefix_name`.
        model_folder: Location where the champion model is persisted between runs.
        output_folder: Destination for the `submission` and `result` exports.
        training: Retraining settings, or None to score with the current champion.
        percent: The percentage of customers to sample after ingestion, for a trial run.
        run_id: Restarting with the same id and configuration skips completed steps. Without an id,
            all steps run every time.
        skip_bad_sources: Keep the existing table if a source is unreadable. Applies only to per-source paths.
        headers: Maps columns to their file headers, or to None if absent. Applies only to per-source paths.
        reports: Names of the `REPORTS` to write as tables after the exports are published.
        training_input: A table name or SQL query to train from, in place of the run's own training table.
        scoring_input: A table name or SQL query to score, in place of the run's own scoring table.
    """

    sources: str | Mapping[str, str] | None
    table_folder: str
    model_folder: str
    output_folder: str
    namespace: str = "offercast"
    prefix: str = "offers"
    training: TrainingConfig | None = field(default_factory=TrainingConfig)
    percent: int = 100
    run_id: str | None = None
    skip_bad_sources: bool = False
    headers: Headers = field(default_factory=dict)
    reports: Sequence[str] = ()
    training_input: str | None = None
    scoring_input: str | None = None

    def __post_init__(self) -> None:
        require_percent(self.percent)
        if self.sources is None:
            if not self.scoring_input or (self.training and not self.training_input):
                raise ValueError(
                    "a run without sources needs a scoring_input and, if it trains, a training_input"
                )
            if self.reports:
                raise ValueError("reports need the sources")
        if self.headers and not isinstance(self.sources, Mapping):
            raise ValueError("headers can be given only with a path for each source")
        columns = {name for schema in SOURCE_SCHEMAS.values() for name in schema.names}
        if unknown := sorted(set(self.headers) - columns):
            raise ValueError(f"no source has the column {', '.join(unknown)}")
        if unknown := sorted(set(self.reports) - set(REPORTS)):
            raise ValueError(
                f"unknown reports {', '.join(unknown)}; choose from {', '.join(REPORTS)}"
            )


class RunStopped(RuntimeError):
    """Raised when a run stops before its last step."""


class MonthlyRun:
    """Runs the pipeline steps. Each step reads only persisted upstream outputs and fully overwrites its own.

    Completed steps are never shared between runs of a different `kind`.
    """

    def __init__(self, spark: SparkSession, config: RunConfig, kind: str = "plain"):
        self.spark, self.config = spark, config
        self.tables = Warehouse(
            spark, config.table_folder, config.namespace, config.prefix
        )
        self.champions = ChampionStore(spark, config.model_folder)
        identity = repr((kind, config)) if config.run_id else uuid.uuid4().hex
        run_key = hashlib.sha256(identity.encode()).hexdigest()[:16]
        self.progress = ProgressTracker(
            spark, self.tables.location("progress"), run_key
        )

    def steps(self) -> dict[str, Callable[[], None]]:
        steps = {
            "ingest": self._ingest,
            "profiles": self._build_profiles,
            "training_table": self._build_training_table,
            "scoring_table": self._build_scoring_table,
            "train": self._train,
            "score": self._score,
            "submission": self._publish_submission,
            "result": self._publish_result,
        }
        skipped = (
            {"ingest", "profiles", "training_table", "scoring_table"}
            if self.config.sources is None
            else set()
        )
        if self.config.training is None:
            skipped |= {"train"} if self.config.reports else {"train", "training_table"}
        steps = {name: step for name, step in steps.items() if name not in skipped}
        return steps | {
            name: partial(self._report, name) for name in self.config.reports
        }

    def run_through(self, last_step: str | None = None) -> None:
        """Run the pending steps up to and including `last_step`, or all of them if it is None."""
        steps = self.steps()
        if last_step not in (None, *steps):
            raise ValueError(
                f"{last_step!r} is not one of the steps {', '.join(steps)}"
            )
        completed_steps = self.progress.finished()
        self.progress.record("started")
        for name, step in steps.items():
            if name not in completed_steps:
                log.info("running step %s", name)
                step()
                self.progress.record(name)
            if name == last_step:
                return

    def is_complete(self) -> bool:
        return self.progress.finished() >= set(self.steps())

    def source(self, name: str) -> DataFrame:
        """Read an ingested source, sampled to the configured percentage of customers."""
        return sample_percent(
            self.tables.read(name), ["customer_id"], self.config.percent
        )

    def training_rows(self) -> DataFrame:
        return self._input(self.config.training_input, "training_table")

    def scoring_rows(self) -> DataFrame:
        return self._input(self.config.scoring_input, "scoring_table")

    def export(self, name: str) -> DataFrame:
        """Read the published `submission` or `result` export from its CSV files."""
        return read_export(
            self.spark,
            f"{self.config.output_folder}/{name}",
            self.tables.read(name).schema,
        )

    def _input(self, table_or_query: str | None, default_table: str) -> DataFrame:
        if table_or_query is None:
            return self.tables.read(default_table)
        return sample_percent(
            read_table_or_query(self.spark, table_or_query),
            ["customer_id"],
            self.config.percent,
        )

    def _ingest(self) -> None:
        config = self.config
        if isinstance(config.sources, str):
            report_df = ingest_deliveries(
                self.spark.read.parquet(config.sources), self.tables
            )
        else:
            report_df = ingest_paths(
                config.sources, self.tables, config.skip_bad_sources, config.headers
            )
        log.info(
            "inputs by status: %s", dict(report_df.groupBy("status").count().collect())
        )

    def _build_profiles(self) -> None:
        self.tables.replace(
            "profiles", get_latest_profiles(self.source("customer_snapshots"))
        )

    def _history(self) -> History:
        return History(
            self.source("payments"),
            self.source("obligation_scores"),
            self.tables.read("profiles"),
        )

    def _build_training_table(self) -> None:
        self.tables.replace(
            "training_table",
            training_table(self.source("train_spine"), self._history()),
        )

    def _build_scoring_table(self) -> None:
        self.tables.replace(
            "scoring_table", scoring_table(self.source("score_spine"), self._history())
        )

    def _train(self) -> None:
        training_df = self.training_rows()
        self.tables.replace("rows_set_aside", excluded_rows_report(training_df))
        training_result = train_and_promote(
            model_frame(training_df), self.champions, self.config.training
        )
        self.tables.replace("training_report", training_result.report(self.spark))

    def _score(self) -> None:
        self.tables.replace(
            "predictions", predict(self.scoring_rows(), self.champions.load())
        )

    def _publish_submission(self) -> None:
        submission_df = publishing.build_submission(self.tables.read("predictions"))
        publishing.publish(
            submission_df, "submission", self.tables, self.config.output_folder
        )

    def _publish_result(self) -> None:
        result_df = publishing.result(self.tables.read("predictions"))
        publishing.publish(result_df, "result", self.tables, self.config.output_folder)

    def _report(self, name: str) -> None:
        sources = {source: self.source(source) for source in SOURCE_SCHEMAS}
        training_df = model_frame(self.training_rows())
        finished_run = FinishedRun(
            sources, training_df, self.tables.read("predictions"), self.champions
        )
        self.tables.replace(name, REPORTS[name](finished_run))


def run(
    spark: SparkSession, config: RunConfig, stop_after: str | None = None
) -> DataFrame:
    """Run the pipeline from source files to both exports, and return the `result` export read back from CSV.

    Raises `RunStopped` if `stop_after` ends the run early, so a partial run is never mistaken for a success.
    """
    pipeline = MonthlyRun(spark, config)
    pipeline.run_through(stop_after)
    if not pipeline.is_complete():
        raise RunStopped(f"the run stopped after step {stop_after}")
    return pipeline.export("result")
