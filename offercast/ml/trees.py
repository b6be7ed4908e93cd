"""Decision tree and random forest training with MLlib."""

import math
from collections.abc import Sequence
from functools import cache, partial
from threading import Semaphore

import numpy as np
import pandas as pd
from pyspark.ml import Model as FittedModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, get

from offercast.ml.binning import BinnedRows
from offercast.ml.encoding import EncodedColumn
from offercast.ml.models import MAX_DEPTH, NODE_FIELDS, TreeModel, validate_node_count
from offercast.ml.selection import TrainingSet
from offercast.operators.sampling import SEED
from offercast.session import CONCURRENT_JOBS, run_concurrently
from offercast.sources.folders import get_shared_folder, temporary_folder

# Limit on the worst-case total leaf count of one MLlib fit. Larger forests are trained in batches.
_LEAVES_PER_BATCH = 1_500_000
# Cache each row's node IDs to avoid sending the trees with every task. Checkpointing only pays off for the long
# lineage of a fit that takes more passes than a tree has levels.
_NODE_CACHE_PARAMS = {"cacheNodeIds": True, "checkpointInterval": MAX_DEPTH + 2}


class FittedTrees(TreeModel):
    """Fitted trees with a prediction at every node, so smaller or shallower models need no refit."""

    def model(self, trees: int | None = None, max_depth: int = MAX_DEPTH) -> TreeModel:
        """Return a model of the first `trees` trees, pruned to `max_depth`."""
        nodes = self.nodes
        nodes = nodes[
            (nodes["tree"] < (trees or math.inf))
            & (nodes["node"] < 2 ** (max_depth + 1))
        ].copy()
        is_leaf = nodes["feature"].isna() | (nodes["node"] >= 2**max_depth)
        nodes.loc[is_leaf, ["feature", "category", "threshold"]] = None
        nodes.loc[~is_leaf, "leaf_value"] = None
        return TreeModel(self.family, self.intercept, nodes)


def grow_tree(training: TrainingSet, k: int, max_depth: int) -> FittedTrees:
    """Fit one Gini decision tree on the top `k` columns. Each leaf holds the positive rate of its rows."""
    if not (columns := training.columns(k)):
        return build_single_leaf_tree(
            "tree", training.labels[1] / training.labels.total()
        )
    binned = training.binned()
    params = {
        "numTrees": 1,
        "maxDepth": max_depth,
        "bootstrap": False,
        "featureSubsetStrategy": "all",
    }
    return FittedTrees(
        "tree", 0.0, _fit_gini_trees(binned.merged(columns), binned, columns, **params)
    )


def grow_forest(
    training: TrainingSet, k: int, max_depth: int, trees: int
) -> FittedTrees:
    """Fit Gini trees on bootstrap samples of individual rows, considering sqrt(n) of the n columns per split.

    Every task in a fit sends statistics for each active node of all its trees, and deep trees have far more active
    nodes than rows. A large forest is therefore parallelized by tree first, and only then by row.
    """
    if not (columns := training.columns(k)):
        return build_single_leaf_tree(
            "forest", training.labels[1] / training.labels.total()
        )
    binned = training.binned()
    batch_size = max(
        1, _LEAVES_PER_BATCH // min(binned.most_combinations(columns), 2**max_depth)
    )
    batches = np.array_split(np.arange(trees), math.ceil(trees / batch_size))
    spark = training.source.rows.sparkSession
    get_shared_folder(spark)
    train_df = binned.single(columns, len(batches)).checkpoint()
    node_counts = []
    params = {"maxDepth": max_depth, "featureSubsetStrategy": "sqrt"}

    def fit_batch(tree_ids: np.ndarray) -> pd.DataFrame:
        # MLlib adds the partition index to the seed, so batch seeds must be far apart to avoid overlap.
        seed = SEED + (int(tree_ids[0]) << 32)
        with _get_fit_semaphore(
            min(spark.sparkContext.defaultParallelism, CONCURRENT_JOBS.get(spark))
        ):
            nodes = _fit_gini_trees(
                train_df, binned, columns, seed, numTrees=len(tree_ids), **params
            )
        node_counts.append(len(nodes))
        validate_node_count(sum(node_counts))
        return nodes.assign(tree=nodes["tree"] + int(tree_ids[0]))

    batch_nodes = run_concurrently(
        spark, [partial(fit_batch, tree_ids) for tree_ids in batches]
    )
    return FittedTrees("forest", 0.0, pd.concat(batch_nodes, ignore_index=True))


def build_single_leaf_tree(family: str, value: float) -> FittedTrees:
    return FittedTrees(
        family,
        0.0,
        pd.DataFrame([(0, 1, None, None, math.nan, value)], columns=NODE_FIELDS),
    )


def read_nodes(model: FittedModel, spark: SparkSession) -> pd.DataFrame:
    """Save an ensemble and read back `tree`, `node`, `leaf_value`, and each split's `column` and last left `bin`."""
    validate_node_count(model.totalNumNodes)
    last_left_bin = (
        floor(get("split.leftCategoriesOrThreshold", 0)).cast("double").alias("bin")
    )
    fields = [
        "treeID",
        "id",
        "prediction",
        "leftChild",
        "rightChild",
        "split.featureIndex",
        last_left_bin,
    ]
    with temporary_folder(spark, "trees") as folder:
        model.save(f"{folder}/model")
        saved_df = spark.read.parquet(f"{folder}/model/data").select(
            "treeID", "nodeData.*"
        )
        nodes = (
            saved_df.select(*fields)
            .toArrow()
            .to_pandas()
            .sort_values(["treeID", "id"], ignore_index=True)
        )
    rename_map = {
        "treeID": "tree",
        "prediction": "leaf_value",
        "featureIndex": "column",
    }
    return nodes.assign(node=_compute_heap_indices(nodes)).rename(columns=rename_map)


def decode_splits(
    nodes: pd.DataFrame, binned: BinnedRows, columns: Sequence[EncodedColumn]
) -> pd.DataFrame:
    """Map each split's `column` and `bin` to its feature, category and threshold."""
    split_lookup = pd.DataFrame(
        [
            (column_index, float(bin_index), column.feature, column.category, threshold)
            for column_index, column in enumerate(columns)
            for bin_index, threshold in enumerate(binned.cuts[column], start=1)
        ],
        columns=["column", "bin", "feature", "category", "threshold"],
    )
    return nodes.merge(split_lookup, "left", on=["column", "bin"])[list(NODE_FIELDS)]


@cache
def _get_fit_semaphore(at_once: int) -> Semaphore:
    """Return the semaphore limiting batch fits across all forests, as nodes use several times more memory in MLlib."""
    return Semaphore(at_once)


def _fit_gini_trees(
    rows: DataFrame,
    binned: BinnedRows,
    columns: Sequence[EncodedColumn],
    seed: int = SEED,
    **params,
) -> pd.DataFrame:
    """Fit regression trees, which yield Gini splits because a 0/1 label's variance is half its Gini impurity.

    MLlib's classification trees would merge sibling leaves that predict the same class, losing their probabilities.
    """
    params |= _NODE_CACHE_PARAMS
    model = RandomForestRegressor(
        maxBins=binned.bins, weightCol="weight", seed=seed, **params
    ).fit(rows)
    return decode_splits(read_nodes(model, rows.sparkSession), binned, columns)


def _compute_heap_indices(nodes: pd.DataFrame) -> np.ndarray:
    """Assign index 1 to each root, and 2n and 2n + 1 to the children of n. `nodes` must be sorted by tree and id."""
    ids, left, right = (
        nodes[name].to_numpy() for name in ("id", "leftChild", "rightChild")
    )
    tree_start = np.arange(len(nodes)) - ids
    heap_indices = np.ones(len(nodes), np.int64)
    level = np.flatnonzero(ids == 0)
    while len(parents := level[left[level] >= 0]):
        level = np.concatenate(
            [tree_start[parents] + left[parents], tree_start[parents] + right[parents]]
        )
        heap_indices[level] = np.concatenate(
            [2 * heap_indices[parents], 2 * heap_indices[parents] + 1]
        )
    return heap_indices
