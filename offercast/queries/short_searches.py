"""Query variants that tune tree ensembles on reduced hyperparameter grids, taking minutes instead of hours.

Logistic regression and the decision tree still use their full grids.
"""

from pyspark.sql import DataFrame, SparkSession

from offercast.ml.families import BOOSTED, FOREST, LOGISTIC, TREE
from offercast.queries import runs, training
from offercast.sources.warehouse import Warehouse

SHORT_FOREST = FOREST.with_grid(max_depth=[10, 20], trees=[100, 200], k=[2, 7])
SHORT_BOOSTED = BOOSTED.with_grid(
    learning_rate=[0.1, 0.3], max_depth=[3], trees=[100], k=[2, 7]
)
SHORT_FAMILIES = (LOGISTIC, SHORT_FOREST, TREE, SHORT_BOOSTED)


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cross-validated random forest accuracy for two values each of depth, tree count and feature count."""
    return training.tune_forest(spark, data_dir, SHORT_FOREST)


def tune_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cross-validated accuracy of shallow boosted trees for two learning rates and two feature counts."""
    return training.tune_boosted(spark, data_dir, SHORT_BOOSTED)


def train_and_promote(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    model_folder: str | None = None,
) -> DataFrame:
    """Run a reduced grid search, save the best model on the holdout set and return one row per model family."""
    return training.train_and_promote(
        spark, data_dir, SHORT_FAMILIES, model_folder=model_folder, warehouse=warehouse
    )


def full_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    model_folder: str | None = None,
) -> DataFrame:
    """Run the full pipeline with a reduced grid search and return the result export."""
    return runs.full_run(spark, data_dir, SHORT_FAMILIES, warehouse, model_folder)


def gated_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    model_folder: str | None = None,
) -> DataFrame:
    """Run the full pipeline with a reduced grid search and the three approval gates; return the check results."""
    return runs.gated_run(
        spark, data_dir, None, SHORT_FAMILIES, warehouse, model_folder
    )


def run_from_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    model_folder: str | None = None,
) -> DataFrame:
    """Train on reduced grids and score from stored tables; return the result export with incumbent and champion F1."""
    return runs.run_from_tables(
        spark, data_dir, SHORT_FAMILIES, warehouse, model_folder
    )
