"""Gradient-boosted trees with log loss and an optional leaf limit per tree."""

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, expr, lit

from offercast.ml.selection import TrainingSet
from offercast.ml.trees import (
    FittedTrees,
    decode_splits,
    read_nodes,
    build_single_leaf_tree,
)
from offercast.operators.sampling import SEED
from offercast.schemas import LABEL


class _Node(NamedTuple):
    """A tree node. Rows go left if their bin at feature index `column` is at most `bin`. Leaves set neither field."""

    leaf_value: float
    column: int = -1
    bin: float = math.nan


def grow_boosted(
    training: TrainingSet,
    k: int,
    max_depth: int,
    trees: int,
    learning_rate: float,
    max_leaves: int | None = None,
    min_leaf_rows: int = 1,
) -> FittedTrees:
    """Fit boosted trees on the top `k` columns. As in MLlib, the first tree fits the labels and has weight 1.

    MLlib's `GBTClassifier` has no leaf limit, so it is used only if `max_leaves` is unset or implied by the depth.
    Otherwise `boost_with_leaf_limit` runs the same algorithm, but prunes each tree before fitting the next.
    """
    label_counts = training.labels
    columns = training.columns(k)
    if not columns or training.binned().size < 2 * min_leaf_rows:
        return build_single_leaf_tree(
            "boosted", math.log((label_counts[1] + 0.5) / (label_counts[0] + 0.5))
        )

    binned = training.binned()
    train_df = binned.merged(columns)
    params = {
        "maxDepth": max_depth,
        "minWeightFractionPerNode": (min_leaf_rows - 0.5) / binned.size,
        "maxBins": binned.bins,
        "weightCol": "weight",
        "seed": SEED,
    }
    tree_weights = np.array([1.0] + [learning_rate] * (trees - 1))
    if max_leaves and max_leaves < 2**max_depth:
        learner = DecisionTreeRegressor(labelCol="residual", **params)
        nodes, _ = boost_with_leaf_limit(
            train_df, binned.names(columns), learner, tree_weights, max_leaves
        )
    else:
        booster = GBTClassifier(maxIter=trees, stepSize=learning_rate, **params)
        nodes = read_nodes(booster.fit(train_df), train_df.sparkSession)
    # The margin is half the log-odds.
    nodes["leaf_value"] *= 2 * tree_weights[nodes["tree"]]
    return FittedTrees("boosted", 0.0, decode_splits(nodes, binned, columns))


def boost_with_leaf_limit(
    df: DataFrame,
    bin_names: Sequence[str],
    learner: DecisionTreeRegressor,
    weights: Sequence[float],
    max_leaves: int,
) -> tuple[pd.DataFrame, DataFrame]:
    """Fit and prune one tree per entry in `weights`, each on the `residual` of the preceding pruned trees.

    Returns the tree nodes and the training rows with their final `margin`.
    """
    sign = 2 * col(LABEL) - 1
    negative_gradient = 4 * sign / (1 + exp(2 * sign * col("margin")))
    df = df.withColumns({"margin": lit(0.0), "residual": sign})
    nodes = []
    for tree_id, weight in enumerate(weights):
        df = df.checkpoint()
        tree = dict(_prune_best_first(learner.fit(df), max_leaves))
        nodes += [(tree_id, node_id, *node) for node_id, node in tree.items()]
        df = df.withColumn(
            "margin",
            expr(f"margin + {float(weight)!r}D * {_tree_to_sql(tree, bin_names)}"),
        )
        df = df.withColumn("residual", negative_gradient)
    return pd.DataFrame(nodes, columns=["tree", "node", *_Node._fields]), df


def _prune_best_first(
    model: DecisionTreeRegressionModel, max_leaves: int
) -> Iterator[tuple[int, _Node]]:
    """Yield the (id, node) pairs kept by repeatedly splitting the highest-gain leaf, up to `max_leaves` leaves."""

    def with_total_gain(node) -> tuple[float, object]:
        # MLlib reports split gain per row, so scale it by the node's row count.
        return (
            node.gain() * node.impurityStats().count() if node.numDescendants() else 0.0
        ), node

    leaves = {1: with_total_gain(model._call_java("rootNode"))}
    while len(leaves) < max_leaves:
        node_id = max(sorted(leaves), key=lambda leaf_id: leaves[leaf_id][0])
        if leaves[node_id][0] <= 0:
            break
        _, node = leaves.pop(node_id)
        split = node.split()
        yield node_id, _Node(
            node.prediction(), split.featureIndex(), math.floor(split.threshold())
        )
        leaves |= {
            2 * node_id: with_total_gain(node.leftChild()),
            2 * node_id + 1: with_total_gain(node.rightChild()),
        }
    for node_id, (_, node) in leaves.items():
        yield node_id, _Node(node.prediction())


def _tree_to_sql(
    tree: Mapping[int, _Node], bin_names: Sequence[str], node_id: int = 1
) -> str:
    node = tree[node_id]
    if node.column < 0:
        return f"{node.leaf_value!r}D"
    left, right = (
        _tree_to_sql(tree, bin_names, child_id)
        for child_id in (2 * node_id, 2 * node_id + 1)
    )
    return f"if({bin_names[node.column]} <= {node.bin}, {left}, {right})"
