"""Gradient-boosted trees that separate PII from false positives, trained with MLlib and evaluated as SQL."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    exp,
    expr,
    inline,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from offercast.llm.expressions import constant
from offercast.llm.pii_candidates import KINDS, with_candidates
from offercast.sources.folders import staged

_REJECT_ALL_THRESHOLD = 2.0


@dataclass(frozen=True)
class SpanTrainingConfig:
    """Up to `max_examples` labelled candidates are sampled by hash; a quarter are held out for calibration."""

    max_examples: int = 50_000
    trees: int = 8
    depth: int = 7
    min_precision: float = 0.95
    seed: int = 0


@dataclass(frozen=True)
class SpanModel:
    """Span classifier. `margin` is SQL that sums the trees over a `features` array; a sigmoid maps it to a probability."""

    margin: str
    slope: float
    intercept: float
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, training: SpanTrainingConfig = SpanTrainingConfig()
    ) -> "SpanModel":
        """Train on `text` and its ground-truth `spans`, given as structs of `start`, `end` and `kind`.

        A candidate is positive if it exactly matches a ground-truth span. Held-out texts are used to fit the sigmoid
        (Platt scaling) and to select, for each kind, the lowest threshold >= 0.5 that achieves `min_precision`.
        """
        candidates = with_candidates(examples, "spans").select(
            "spans", "text", inline("candidates")
        )
        label = (
            when(array_contains("spans", struct("start", "end", "kind")), 1)
            .otherwise(0)
            .alias("label")
        )
        sample_hash = xxhash64(lit(training.seed), "text").alias("draw")
        labelled = candidates.filter(~col("certain")).select(
            "kind", "features", label, sample_hash
        )
        with staged(
            labelled.orderBy("draw", "features").limit(training.max_examples)
        ) as sample:
            is_holdout = col("draw") % 4 == 0
            margin_sql = _fit_trees(sample.filter(~is_holdout), training)
            holdout_rows = (
                sample.filter(is_holdout)
                .select("kind", expr(margin_sql), "label")
                .collect()
            )
        if len({row["label"] for row in holdout_rows}) < 2:
            raise ValueError(
                "too few examples: the held-out quarter needs both right and wrong candidates"
            )

        kinds, margins, labels = map(np.array, zip(*holdout_rows, strict=True))
        slope, intercept = fit_platt_scaling(margins, labels)
        probabilities = _sigmoid(slope * margins + intercept)
        thresholds = {
            k: find_lowest_threshold(
                probabilities[kinds == k], labels[kinds == k], training.min_precision
            )
            for k in KINDS
        }
        return cls(margin_sql, slope, intercept, thresholds)

    def probabilities(self, candidates_col: str) -> Column:
        """Return the PII probability of each candidate in the array column named `candidates_col`."""
        margins = expr(
            f"transform({candidates_col}.features, features -> {self.margin})"
        )
        return transform(
            margins, lambda margin: 1 / (1 + exp(-self.slope * margin - self.intercept))
        )

    def threshold(self, kind: Column) -> Column:
        return constant(self.thresholds, "map<string,double>")[kind]


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the sigmoid's slope and intercept. Label smoothing keeps them finite when the classes are separable."""
    positive_count = labels.sum()
    targets = np.where(
        labels == 1,
        (positive_count + 1) / (positive_count + 2),
        1 / (len(labels) - positive_count + 2),
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(30):
        probabilities = _sigmoid(design_matrix @ weights)
        hessian = design_matrix.T @ (
            design_matrix * (probabilities * (1 - probabilities))[:, None]
        )
        weights += np.linalg.lstsq(
            hessian, design_matrix.T @ (targets - probabilities)
        )[0]
    return float(weights[0]), float(weights[1])


def find_lowest_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that achieves `min_precision`, or a value above 1 if none does."""
    for threshold in (0.5, *np.unique(probabilities[probabilities > 0.5])):
        accepted_labels = labels[probabilities >= threshold]
        if accepted_labels.sum() >= min_precision * len(accepted_labels):
            return float(threshold)
    return _REJECT_ALL_THRESHOLD


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_trees(train_df: DataFrame, training: SpanTrainingConfig) -> str:
    classifier = GBTClassifier(
        maxIter=training.trees,
        maxDepth=training.depth,
        stepSize=0.5,
        minInstancesPerNode=8,
        seed=training.seed,
    )
    model = classifier.setMinInfoGain(1e-4).fit(
        train_df.select(array_to_vector(col("features")).alias("features"), "label")
    )
    roots = (tree._call_java("rootNode") for tree in model.trees)
    return " + ".join(map(_tree_to_sql, roots, model.treeWeights))


def _tree_to_sql(node, weight: float) -> str:
    if node.numDescendants() == 0:
        return f"{weight * node.prediction():.9f}D"
    split = node.split()
    left_sql = _tree_to_sql(node.leftChild(), weight)
    right_sql = _tree_to_sql(node.rightChild(), weight)
    return f"if(features[{split.featureIndex()}] <= {int(split.threshold())}, {left_sql}, {right_sql})"
