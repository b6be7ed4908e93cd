"""Run the monthly pipeline with three approval gates that validate its inputs, execution and results.

Live tables are replaced, results are published and models are promoted only after all three gates pass.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, try_divide

from offercast.ml.registry import ChampionStore
from offercast.plans import quality
from offercast.plans.ingest import REPORT_TABLE
from offercast.plans.model_inputs import model_frame
from offercast.plans.monthly_run import MonthlyRun, RunConfig
from offercast.schemas import LABEL, SOURCE_SCHEMAS
from offercast.session import run_concurrently
from offercast.sizing import create_summary_df

log = logging.getLogger(__name__)

# Tables written by each step before the final gate, excluding the source tables.
_STEP_TABLES = {
    "ingest": [REPORT_TABLE],
    "profiles": ["profiles"],
    "training_table": ["training_table"],
    "scoring_table": ["scoring_table"],
    "train": ["rows_set_aside", "training_report"],
    "score": ["predictions"],
}


@dataclass(frozen=True)
class GateThresholds:
    """Gate check thresholds. Shares range from 0 to 1; accuracy gain is over the majority-class baseline."""

    max_rejected_file_share: float = 0.25
    max_faulty_row_share: float = 0.10
    min_matched_payment_share: float = 0.50
    min_offered_share: float = 0.01
    max_offered_share: float = 0.99
    min_accuracy_gain: float = 0.0


class Check(NamedTuple):
    """An observed metric and its allowed range. The check fails if the metric is missing."""

    name: str
    observed: float | None
    at_least: float | None = None
    at_most: float | None = None

    @property
    def passed(self) -> bool:
        if self.observed is None:
            return False
        too_low = self.at_least is not None and self.observed < self.at_least
        return not too_low and (self.at_most is None or self.observed <= self.at_most)


@dataclass
class Approval:
    """Check results for each gate reached, in execution order."""

    checks: dict[str, list[Check]] = field(default_factory=dict)

    @property
    def failed_gate(self) -> str | None:
        return next(
            (
                gate
                for gate, checks in self.checks.items()
                if not all(c.passed for c in checks)
            ),
            None,
        )

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per check, plus one for each gate skipped because of an earlier failure."""
        rows = []
        for gate_no, gate in enumerate(_GATES, start=1):
            results = [
                (*check, "passed" if check.passed else "failed")
                for check in self.checks.get(gate, [])
            ]
            for result in results or [(None, None, None, None, "not reached")]:
                rows.append(
                    (gate_no, gate, *result, self.failed_gate, self.failed_gate is None)
                )
        schema = """
            gate_no int, gate string, check_name string, observed double, at_least double, at_most double,
            status string, stopped_at string, published boolean
        """
        return create_summary_df(spark, rows, schema)


class StagedRun(MonthlyRun):
    """A monthly run that stages its tables and models, promoting them to `live` once approved.

    Staging tables have `_pending` appended to their prefix and are retained for inspection if a gate fails.
    """

    def __init__(self, spark: SparkSession, config: RunConfig):
        super().__init__(spark, config, kind="gated")
        self.live = MonthlyRun(spark, config, kind="gated")
        self.tables = replace(self.live.tables, prefix=f"{config.prefix}_pending")
        self.champions = ChampionStore(
            spark, f"{self.tables.location('models')}/{self.progress.run_key}"
        )

    def steps(self) -> dict[str, Callable[[], None]]:
        staging_steps = dict(
            takewhile(lambda step: step[0] != "submission", super().steps().items())
        )
        approval_steps = {
            "approve_tables": self._approve_tables,
            "approve_model": self._approve_model,
        }
        return {"incumbent": self._copy_incumbent} | staging_steps | approval_steps

    def source(self, name: str) -> DataFrame:
        return (
            super().source(name)
            if name in self._loaded_sources()
            else self.live.source(name)
        )

    def _loaded_sources(self) -> list[str]:
        """Return the sources loaded by this run. Skipped sources and those without a path keep their live tables."""
        if isinstance(self.config.sources, str):
            return list(SOURCE_SCHEMAS)
        return [
            row.source_table
            for row in self.tables.read(REPORT_TABLE)
            .filter("status = 'loaded'")
            .collect()
        ]

    def _copy_incumbent(self) -> None:
        if (incumbent := self.live.champions.incumbent()) is not None:
            self.champions.promote(incumbent)

    def _approve_tables(self) -> None:
        names = [
            *self._loaded_sources(),
            *(name for step in self.steps() for name in _STEP_TABLES.get(step, ())),
        ]
        run_concurrently(
            self.spark,
            [
                partial(self.live.tables.replace, name, self.tables.read(name))
                for name in names
            ],
        )

    def _approve_model(self) -> None:
        if (
            self.config.training
            and self.tables.read("training_report").filter("champion").first().position
            > 0
        ):
            self.live.champions.promote(self.champions.load())


def run_with_gates(
    spark: SparkSession, config: RunConfig, limits: GateThresholds | None = None
) -> Approval:
    """Run the pipeline, stopping at the first failed gate. Check results are also written to `gate_report`.

    Resuming with the same `run_id` skips completed steps but re-evaluates every gate.
    """
    if config.sources is None:
        raise ValueError("the gates need the sources")
    staged_run = StagedRun(spark, config)
    approval = Approval()
    for gate, (last_step, run_checks) in _GATES.items():
        try:
            staged_run.run_through(last_step)
        except Exception as error:
            log.exception("a step before the %s gate failed", gate)
            approval.checks[gate] = [
                Check(f"steps finish without error: {error}", None)
            ]
        else:
            approval.checks[gate] = list(
                run_checks(staged_run, limits or GateThresholds())
            )
        if approval.failed_gate:
            log.error("the run stopped at the %s gate", gate)
            break
    else:
        staged_run.run_through()
        staged_run.live.run_through()
    staged_run.live.tables.replace("gate_report", approval.report(spark))
    return approval


def _input_checks(monthly: MonthlyRun, limits: GateThresholds) -> Iterator[Check]:
    rejection_rate = _fraction_matching(
        monthly.tables.read(REPORT_TABLE), col("status") != "loaded"
    )
    yield Check(
        "share of files rejected",
        rejection_rate,
        at_most=limits.max_rejected_file_share,
    )
    counts = quality.count_quality_issues(
        {name: monthly.source(name) for name in SOURCE_SCHEMAS}, repeats=False
    )
    for source, row_count, invalid_count in sorted(
        counts.select("source_table", "row_count", "faulty_rows").collect()
    ):
        yield Check(f"rows in {source}", row_count, at_least=1)
        yield Check(
            f"share of faulty rows in {source}",
            invalid_count / max(row_count, 1),
            at_most=limits.max_faulty_row_share,
        )


def _execution_checks(monthly: MonthlyRun, limits: GateThresholds) -> Iterator[Check]:
    scoring_df = monthly.scoring_rows()
    row_count = scoring_df.count()
    yield Check(
        "scoring rows cover the spine",
        row_count,
        at_least=monthly.source("score_spine").count(),
    )
    yield Check(
        "one prediction per scoring row",
        monthly.tables.read("predictions").count(),
        row_count,
        row_count,
    )
    match_rate = _fraction_matching(scoring_df, col("payment_month").isNotNull())
    yield Check(
        "share of scoring rows with a payment",
        match_rate,
        at_least=limits.min_matched_payment_share,
    )


def _plausibility_checks(
    monthly: MonthlyRun, limits: GateThresholds
) -> Iterator[Check]:
    predictions = monthly.tables.read("predictions")
    yield Check(
        "share of probabilities from 0 to 1",
        _fraction_matching(predictions, col("probability").between(0, 1)),
        1,
    )
    offer_rate = _fraction_matching(predictions, col("prediction") == 1)
    yield Check(
        "share of rows offered an option",
        offer_rate,
        limits.min_offered_share,
        limits.max_offered_share,
    )
    if monthly.config.training is not None:
        positive_rate = _fraction_matching(
            model_frame(monthly.training_rows()), col(LABEL) == 1
        )
        champion = monthly.tables.read("training_report").filter("champion").first()
        accuracy_gain = champion.accuracy - max(positive_rate, 1 - positive_rate)
        yield Check(
            "held-out accuracy above the majority label",
            accuracy_gain,
            at_least=limits.min_accuracy_gain,
        )


def _fraction_matching(df: DataFrame, condition: Column) -> float | None:
    return df.agg(try_divide(count_if(condition), count("*"))).first()[0]


# Maps each gate to the last step that runs before it and its check function.
_GATES = {
    "inputs": ("ingest", _input_checks),
    "execution": ("score", _execution_checks),
    "plausibility": ("score", _plausibility_checks),
}
