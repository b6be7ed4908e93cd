"""Fitted classifiers and scoring functions.

Each model includes its own preprocessing: the features and categories it uses, and their scaling parameters.
Scoring does not require the training data, and an unknown category matches no indicator.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, pandas_udf, struct

from offercast.functions.numbers import predicted_label, sigmoid
from offercast.ml.encoding import NO_OVERRIDES, FeatureOverrides, EncodedColumn
from offercast.ml.kernels import TreeArrays, leaf_sums
from offercast.schemas import FeatureSpec
from offercast.session import TREE_FIT_ROWS, register_module_by_value

register_module_by_value(leaf_sums)

# Trees are broadcast for scoring at 32 bytes per node, so this caps the broadcast at about 1 GB.
MAX_NODES = 32_000_000
# MLlib's maximum supported depth, used in place of unlimited depth.
MAX_DEPTH = 30

NODE_FIELDS = ("tree", "node", "feature", "category", "threshold", "leaf_value")


@dataclass(frozen=True)
class LogisticModel:
    """A linear model: the log-odds of label 1 are the intercept plus the weighted sum of the scaled columns."""

    intercept: float
    columns: tuple[EncodedColumn, ...]
    weights: tuple[float, ...]
    family = "logistic"

    def probability(self, overrides: FeatureOverrides = NO_OVERRIDES) -> Column:
        terms = (
            weight * column.scaled(overrides)
            for column, weight in zip(self.columns, self.weights, strict=True)
        )
        return sigmoid(sum(terms, lit(0.0)) + self.intercept)


@dataclass(frozen=True, eq=False)
class TreeModel:
    """A tree-based model: `tree` and `forest` average the leaf values; `boosted` adds them to the log-odds.

    `nodes` has the `NODE_FIELDS` columns. Traversal starts at node 1 and moves from node n to 2n if the unscaled
    value is at most the threshold, otherwise to 2n + 1. A node without a feature is a leaf.
    """

    family: str
    intercept: float
    nodes: pd.DataFrame
    _sent: dict[SparkContext, Broadcast] = field(
        default_factory=dict, init=False, repr=False
    )

    def __post_init__(self) -> None:
        validate_node_count(len(self.nodes))

    @cached_property
    def columns(self) -> tuple[EncodedColumn, ...]:
        split_cols = (
            self.nodes[["feature", "category"]]
            .dropna(subset="feature")
            .drop_duplicates()
        )
        return tuple(
            EncodedColumn(name, None if pd.isna(value) else value)
            for name, value in split_cols.to_numpy()
        )

    def probability(
        self,
        overrides: FeatureOverrides = NO_OVERRIDES,
        trees: int | None = None,
        max_depth: int = MAX_DEPTH,
    ) -> Column:
        """Score with all trees or the first `trees`. Truncating at `max_depth` requires node values at that depth."""
        num_trees = min(trees or math.inf, self.nodes["tree"].nunique())
        total = self._leaf_sum(overrides, num_trees, max_depth)
        return (
            sigmoid(total + self.intercept)
            if self.family == "boosted"
            else total / num_trees
        )

    def release(self) -> None:
        """Destroy the tree broadcasts. Query plans built before this call must not be run again."""
        while self._sent:
            self._sent.popitem()[1].destroy()

    def _leaf_sum(
        self, overrides: FeatureOverrides, num_trees: int, max_depth: int
    ) -> Column:
        """Sum leaf values with NumPy, because thousands of nested CASE expressions would be too large to compile."""
        columns = self.columns
        if not columns:
            return lit(
                float(self.nodes.nsmallest(num_trees, "tree")["leaf_value"].sum())
            )
        broadcast_trees = self._broadcast()

        @pandas_udf("double")
        def sum_leaves(*inputs: pd.Series) -> pd.Series:
            return pd.Series(
                leaf_sums(
                    broadcast_trees.value, np.column_stack(inputs), num_trees, max_depth
                )
            )

        return sum_leaves(*(column.unscaled(overrides) for column in columns))

    def _broadcast(self) -> Broadcast:
        """Broadcast the trees once per SparkContext for reuse across query plans and streaming micro-batches."""
        sc = SparkSession.active().sparkContext
        if sc not in self._sent:
            self._sent[sc] = sc.broadcast(self._arrays())
        return self._sent[sc]

    def _arrays(self) -> TreeArrays:
        splits = self.nodes.dropna(subset="feature")
        input_idx = splits.groupby(
            ["feature", "category"], sort=False, dropna=False
        ).ngroup()
        nodes = self.nodes.assign(input=input_idx).sort_values(["tree", "node"])
        node_ids = nodes["node"].to_numpy(np.int64)
        is_leaf = nodes["feature"].isna().to_numpy()
        node_keys = (nodes["tree"].to_numpy(np.int64) << 32) + node_ids
        return TreeArrays(
            roots=np.flatnonzero(node_ids == 1),
            depths=np.log2(nodes.groupby("tree")["node"].max().to_numpy(float)).astype(
                int
            ),
            inputs=nodes["input"].fillna(0).to_numpy(np.int64),
            thresholds=np.where(is_leaf, np.inf, nodes["threshold"].to_numpy(float)),
            left=np.searchsorted(
                node_keys, np.where(is_leaf, node_keys, node_keys + node_ids)
            ),
            values=nodes["leaf_value"].to_numpy(float),
            cuts=[
                np.sort(edges)
                for edges in splits["threshold"]
                .astype(float)
                .groupby(input_idx)
                .unique()
            ],
        )


Model = LogisticModel | TreeModel


def validate_node_count(node_count: int) -> None:
    if node_count > MAX_NODES:
        hint = f"lower {TREE_FIT_ROWS.key} or the depth"
        raise ValueError(
            f"{node_count:,} tree nodes exceed the limit of {MAX_NODES:,}; {hint}"
        )


def validate_model(model: Model, spec: FeatureSpec) -> None:
    """Raise ValueError unless the model's numeric inputs are numeric in `spec` and its indicators are categorical.

    A valid model can score any conformed row, including rows with unseen categories.
    """
    for column in model.columns:
        if column.feature not in (
            spec.numeric if column.category is None else spec.categorical
        ):
            raise ValueError(
                f"the model uses {column.name}, which the features do not provide"
            )


def score(df: DataFrame, model: Model) -> DataFrame:
    """Add the `prediction` and the `probability` of label 1. Rows must have no missing features."""
    scored = df.withColumn("probability", model.probability())
    return scored.select(
        *df.columns,
        predicted_label(col("probability")).alias("prediction"),
        "probability",
    )


def probability_by_model(models: Mapping[int, Model]) -> Column:
    """Return an array with one (`model_id`, `probability`) struct per model, sorted by id."""
    results = [
        struct(
            lit(model_id).cast("long").alias("model_id"),
            model.probability().alias("probability"),
        )
        for model_id, model in sorted(models.items())
    ]
    return array(*results)


def score_models(
    df: DataFrame, models: Mapping[int, Model], keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Score each (row, model) pair in one pass, returning `keep`, `model_id`, `probability` and `prediction`."""
    scored = df.select(*keep, inline(probability_by_model(models)))
    return scored.withColumn("prediction", predicted_label(col("probability")))
