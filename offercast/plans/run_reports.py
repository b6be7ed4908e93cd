"""Optional reports that a monthly run can write alongside its predictions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from offercast.ml.registry import ChampionStore
from offercast.plans import feature_reports, model_reports, publishing, quality
from offercast.schemas import OFFER_FEATURES


@dataclass(frozen=True)
class FinishedRun:
    """Report inputs from a completed run: sources, prepared training data, predictions and the champion store."""

    sources: quality.Sources
    frame: DataFrame
    predictions: DataFrame
    champions: ChampionStore


REPORTS: dict[str, Callable[[FinishedRun], DataFrame]] = {
    "input_faults": lambda run: quality.count_quality_issues(run.sources),
    "quarantine": lambda run: quality.find_invalid_rows(run.sources),
    "monthly_coverage": lambda run: quality.monthly_coverage(run.sources),
    "join_coverage": lambda run: quality.join_coverage(run.sources),
    "repeated_panel_keys": lambda run: quality.find_duplicate_panel_keys(run.sources),
    "snapshot_leakage": lambda run: quality.snapshot_leakage(run.sources),
    "batch_feature_drift": lambda run: feature_reports.feature_drift(
        run.frame, run.predictions, OFFER_FEATURES
    ),
    "unseen_categories": lambda run: feature_reports.unseen_categories(
        run.frame, run.predictions, OFFER_FEATURES
    ),
    "metrics_by_month_segment": lambda run: model_reports.metrics_by_group(
        run.frame, run.champions.load(), ["period", "segment"]
    ),
    "upstream_score_benchmark": lambda run: model_reports.upstream_benchmark(
        run.sources["train_spine"], run.sources["obligation_scores"]
    ),
    "customer_offer_list": lambda run: publishing.build_offer_list(run.predictions),
    "repeated_output_ids": lambda run: publishing.find_duplicate_ids(run.predictions),
}
