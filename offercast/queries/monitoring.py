"""Queries for monitoring data quality, features and model performance."""

from pyspark.sql import DataFrame, SparkSession

from offercast.operators.imputation import compute_approximate_medians
from offercast.plans import model_reports, quality
from offercast.plans.feature_reports import feature_drift
from offercast.plans.model_inputs import fit_fill_values, model_frame
from offercast.queries.portfolio import Portfolio
from offercast.schemas import OFFER_FEATURES
from offercast.session import run_concurrently
from offercast.sources.folders import stage
from offercast.sources.warehouse import Warehouse


def validate_inputs(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate source schemas, copy invalid rows to a quarantine table and count data quality issues."""
    portfolio = Portfolio(spark, data_dir)
    quality.check_schemas(portfolio)
    warehouse = warehouse or Warehouse.fresh(spark)
    warehouse.replace("quarantine", quality.find_invalid_rows(portfolio))
    return quality.count_quality_issues(portfolio)


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly join coverage for each spine to explain the feature table row counts."""
    return quality.join_coverage(Portfolio(spark, data_dir))


def repeated_panel_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate obligation-month keys, which cause join fan-out in the feature tables."""
    return quality.find_duplicate_panel_keys(Portfolio(spark, data_dir))


def snapshot_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure leakage in the training table from customer profiles dated after the outcome."""
    return quality.snapshot_leakage(Portfolio(spark, data_dir))


def approx_panel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and obligations per source and month to detect incomplete deliveries."""
    return quality.monthly_coverage(Portfolio(spark, data_dir))


def approx_fill_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the medians used to impute the scoring batch's numeric features in a single pass."""
    return compute_approximate_medians(
        Portfolio(spark, data_dir).scoring_table(), OFFER_FEATURES.numeric
    )


def batch_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the training data and the scoring batch for each encoded feature."""
    portfolio = Portfolio(spark, data_dir)
    train_df, batch_df = run_concurrently(
        spark, [portfolio.stored_model_frame, portfolio.filled_batch]
    )
    return feature_drift(train_df, batch_df, OFFER_FEATURES)


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted precision, recall and F1 for each saved model on the labelled rows."""
    portfolio = Portfolio(spark, data_dir)
    return model_reports.evaluation_report(portfolio.model_frame(), portfolio.models())


def metrics_by_month_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the serving model by month and customer segment."""
    portfolio = Portfolio(spark, data_dir)
    return model_reports.metrics_by_group(
        portfolio.model_frame(), portfolio.incumbent(), ["period", "segment"]
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each saved model's calibration across ten equal-width probability bins."""
    portfolio = Portfolio(spark, data_dir)
    return model_reports.calibration(portfolio.model_frame(), portfolio.models())


def offer_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the serving model's offer count and performance at decision thresholds other than 0.5."""
    portfolio = Portfolio(spark, data_dir)
    return model_reports.threshold_curve(portfolio.model_frame(), portfolio.incumbent())


def model_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threshold-independent metrics (AUC, Gini and KS) for each saved model."""
    portfolio = Portfolio(spark, data_dir)
    return model_reports.discrimination(portfolio.model_frame(), portfolio.models())


def missing_source_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how missing payment, profile or score data affects the serving model."""
    portfolio = Portfolio(spark, data_dir)
    train_df = stage(portfolio.training_table())
    return model_reports.missing_source_impact(
        model_frame(train_df), portfolio.incumbent(), fit_fill_values(train_df)
    )


def upstream_score_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each upstream probability on its own as a baseline for trained models."""
    portfolio = Portfolio(spark, data_dir)
    return model_reports.upstream_benchmark(
        portfolio["train_spine"], portfolio["obligation_scores"]
    )


def approx_probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each saved model's probability deciles on the scoring batch as a check before publishing."""
    portfolio = Portfolio(spark, data_dir)
    return model_reports.probability_percentiles(
        *run_concurrently(spark, [portfolio.filled_batch, portfolio.models])
    )
