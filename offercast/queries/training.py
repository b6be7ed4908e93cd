"""Model training, hyperparameter tuning and model comparison queries."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offercast.ml.families import (
    BOOSTED,
    BOOSTED_DEPTHWISE,
    DEFAULT_FAMILIES,
    FOREST,
    LOGISTIC,
    TREE,
    ModelFamily,
)
from offercast.ml.models import score
from offercast.ml.selection import MAX_FEATURES, select_columns
from offercast.ml.tuning import CrossValidation
from offercast.operators.combining import union_with_source
from offercast.operators.sampling import FOLDS, holdout_split
from offercast.plans import model_reports, training
from offercast.plans.model_inputs import model_frame
from offercast.plans.training import TrainingConfig
from offercast.queries.portfolio import Portfolio
from offercast.schemas import LABEL, OFFER_FEATURES
from offercast.session import run_concurrently
from offercast.sizing import create_summary_df
from offercast.sources.folders import stage, staged, temporary_folder
from offercast.sources.warehouse import Warehouse


def train_logistic(
    spark: SparkSession, data_dir: str, k: int = MAX_FEATURES
) -> DataFrame:
    """Fit a regularized logistic regression on the top `k` features of all labelled rows and return its weights."""
    with staged(Portfolio(spark, data_dir).model_frame()) as df:
        model = LOGISTIC.fit(select_columns(df, OFFER_FEATURES, k), k=k)
    terms = [
        (column.name, weight)
        for column, weight in zip(model.columns, model.weights, strict=True)
    ]
    return create_summary_df(
        spark, [("intercept", model.intercept), *terms], "term string, weight double"
    )


def train_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree on the training set and score the training and holdout sets."""
    return _score_train_and_holdout(spark, data_dir, TREE, max_depth=10)


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training set and score the training and holdout sets."""
    return _score_train_and_holdout(spark, data_dir, FOREST, max_depth=10, trees=100)


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees (max 31 leaves, min 20 rows per leaf) and score the training and holdout sets."""
    return _score_train_and_holdout(
        spark, data_dir, BOOSTED, learning_rate=0.1, max_depth=5, trees=100
    )


def train_boosted_depthwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees limited only by depth and score the training and holdout sets."""
    return _score_train_and_holdout(
        spark, data_dir, BOOSTED_DEPTHWISE, learning_rate=0.1, max_depth=3, trees=100
    )


def tune_logistic(
    spark: SparkSession, data_dir: str, family: ModelFamily = LOGISTIC
) -> DataFrame:
    """Return cross-validated logistic regression accuracy by feature count."""
    return _tune(spark, data_dir, family)


def tune_tree(
    spark: SparkSession, data_dir: str, family: ModelFamily = TREE
) -> DataFrame:
    """Return cross-validated decision tree accuracy by depth and feature count."""
    return _tune(spark, data_dir, family)


def tune_forest(
    spark: SparkSession, data_dir: str, family: ModelFamily = FOREST
) -> DataFrame:
    """Return cross-validated random forest accuracy by depth, tree count and feature count."""
    return _tune(spark, data_dir, family)


def tune_boosted(
    spark: SparkSession, data_dir: str, family: ModelFamily = BOOSTED
) -> DataFrame:
    """Return cross-validated boosted tree accuracy by learning rate, depth, tree count and feature count."""
    return _tune(spark, data_dir, family).withColumn(
        "learning_rate", col("learning_rate").cast("decimal(3,2)")
    )


def train_and_promote(
    spark: SparkSession,
    data_dir: str,
    families: Sequence[ModelFamily] = DEFAULT_FAMILIES,
    max_features: int = MAX_FEATURES,
    folds: int = FOLDS,
    model_folder: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Tune each model family, compare them on the holdout set and save the best. Return one row per family."""
    data = Portfolio(spark, data_dir)
    table = (warehouse or Warehouse.fresh(spark)).replace(
        "training_table", data.training_table()
    )
    config = TrainingConfig(families, max_features, folds)
    result = training.train_and_promote(
        model_frame(table), data.champion_store(folder=model_folder), config
    )
    return result.report(spark).withColumnRenamed("cv_score", "cv_accuracy")


def retrain_against_incumbent(
    spark: SparkSession, data_dir: str, runs: int = 2, model_folder: str | None = None
) -> DataFrame:
    """Retrain a tuned logistic regression `runs` times, promoting it only if it outperforms the production model."""
    data = Portfolio(spark, data_dir)
    store = data.champion_store(data.incumbent(), model_folder)
    report_rows = []
    with staged(data.model_frame()) as df:
        for run_no in range(1, runs + 1):
            result = training.train_and_promote(df, store, TrainingConfig([LOGISTIC]))
            scores = result.incumbent_score("weighted_f1"), result.challenger_score(
                "weighted_f1"
            )
            report_rows.append(
                (run_no, result.total_rows, *scores, result.winner is not None)
            )
    schema = "run_no int, total_rows bigint, incumbent_f1 double, challenger_f1 double, promoted boolean"
    return create_summary_df(spark, report_rows, schema)


def select_champion(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Evaluate each saved model against the current champion in turn and persist the final champion."""
    data = Portfolio(spark, data_dir)
    return training.promote_best_saved(
        data.model_frame(), data.models(), data.champion_store(folder=model_folder)
    )


def out_of_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest, evaluating each month with a model trained on all earlier months."""
    return model_reports.backtest(
        Portfolio(spark, data_dir).stored_model_frame(), OFFER_FEATURES
    )


def point_in_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly on `newest` and `known_in_time` profiles to check whether data leakage inflates the metrics.

    The point-in-time table has fewer rows because it excludes outcomes before the customer's first dated snapshot.
    """
    data = Portfolio(spark, data_dir)
    loaders = {
        "newest": data.training_table,
        "known_in_time": data.point_in_time_training_table,
    }

    def run_backtest(variant: str) -> DataFrame:
        return model_reports.backtest(
            stage(model_frame(loaders[variant]())), OFFER_FEATURES
        )

    results = run_concurrently(
        spark, [partial(run_backtest, variant) for variant in loaders]
    )
    return union_with_source(dict(zip(loaders, results, strict=True)), "profiles")


def _score_train_and_holdout(
    spark: SparkSession, data_dir: str, family: ModelFamily, **settings: float
) -> DataFrame:
    split_df = holdout_split(
        Portfolio(spark, data_dir).stored_model_frame(), ["panel_key"]
    )
    train_data = select_columns(split_df.filter(~col("held_out")), OFFER_FEATURES)
    scored_df = score(split_df, family.fit(train_data, k=MAX_FEATURES, **settings))
    return scored_df.select(
        "panel_key", LABEL, "p_propensity", "held_out", "prediction", "probability"
    )


def _tune(spark: SparkSession, data_dir: str, family: ModelFamily) -> DataFrame:
    with temporary_folder(spark, "tuning") as folder:
        df = stage(Portfolio(spark, data_dir).model_frame(), folder)
        result = CrossValidation(df, OFFER_FEATURES, scratch=folder).tune(family)
    return result.report(spark).withColumnsRenamed(
        {"fold_scores": "fold_accuracies", "mean_score": "mean_accuracy"}
    )
