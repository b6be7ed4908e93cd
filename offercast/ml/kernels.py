"""The NumPy arithmetic that tasks apply to their batches of rows."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple, TypedDict

import numpy as np
import pyarrow as pa


class LogisticPoint(NamedTuple):
    """One logistic fit at its current coefficients, the first of which is the intercept."""

    parts: list[int]
    inputs: list[int]
    center: np.ndarray
    spread: np.ndarray
    coefficients: np.ndarray


def logistic_sums(
    batches: Iterable[pa.RecordBatch], points: Sequence[LogisticPoint]
) -> Iterator[pa.RecordBatch]:
    """For each point, the log loss, gradient and Hessian summed over a partition, as one flat array.

    A batch holds the part, the label and the unscaled inputs, in that order.
    """
    totals = [
        np.zeros(1 + len(point.coefficients) * (1 + len(point.coefficients)))
        for point in points
    ]
    for batch in batches:
        parts, labels, *inputs = (column.to_numpy() for column in batch.columns)
        members, scaled = {}, {}
        for total, point in zip(totals, points, strict=True):
            if (rows := members.get(its_parts := tuple(point.parts))) is None:
                rows = members[its_parts] = np.flatnonzero(np.isin(parts, point.parts))
            columns = list(zip(point.inputs, point.center, point.spread, strict=True))
            for i, center, spread in columns:
                if (its_parts, i, center, spread) not in scaled:
                    scaled[its_parts, i, center, spread] = (
                        inputs[i][rows] - center
                    ) / spread
            x = np.array(
                [
                    np.ones(len(rows)),
                    *(scaled[its_parts, *column] for column in columns),
                ]
            )
            total += _sum_loss_and_derivatives(x, labels[rows], point.coefficients)
    yield pa.record_batch(
        {"point": pa.array(range(len(points)), pa.int32()), "sums": totals}
    )


def _sum_loss_and_derivatives(
    x: np.ndarray, labels: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    log_odds = coefficients @ x
    tail = np.exp(-np.abs(log_odds))
    chance = np.where(log_odds > 0, 1.0, tail) / (1 + tail)
    loss = np.log1p(tail) + np.maximum(log_odds, 0) - labels * log_odds
    hessian = (x * (tail / (1 + tail) ** 2)) @ x.T
    return np.concatenate([[loss.sum()], x @ (chance - labels), hessian.ravel()])


class TreeArrays(TypedDict):
    """Trees as arrays over all their nodes. A right child follows the left; a leaf is its own child.

    `cuts` holds the different thresholds of each input, sorted.
    """

    roots: np.ndarray
    depths: np.ndarray
    inputs: np.ndarray
    thresholds: np.ndarray
    left: np.ndarray
    values: np.ndarray
    cuts: list[np.ndarray]


def leaf_sums(
    trees: TreeArrays, x: np.ndarray, count: int, max_depth: int
) -> np.ndarray:
    """For each row of `x`, the sum over the first `count` trees of the value it reaches within `max_depth` steps.

    Rows that lie between the same thresholds reach the same nodes, so only one of them walks the trees.
    """
    groups = np.zeros(len(x), np.int64)
    for values, cuts in zip(x.T, trees["cuts"], strict=True):
        exceeded = np.where(np.isnan(values), 0, np.searchsorted(cuts, values))
        _, firsts, groups = np.unique(
            groups * (len(cuts) + 1) + exceeded, return_index=True, return_inverse=True
        )
    return _traverse_trees(trees, x[firsts], count, max_depth)[groups]


def _traverse_trees(
    trees: TreeArrays, x: np.ndarray, count: int, max_depth: int
) -> np.ndarray:
    row_starts = np.arange(len(x)) * x.shape[1]
    # All positions are valid, and `take` is fastest in the mode that does not check them.
    cell, column, threshold, left, value = (
        partial(array.take, mode="wrap")
        for array in (
            x.ravel(),
            trees["inputs"],
            trees["thresholds"],
            trees["left"],
            trees["values"],
        )
    )
    total = np.zeros(len(x))
    for root, depth in zip(
        trees["roots"][:count], trees["depths"][:count], strict=True
    ):
        node = root
        for _ in range(min(depth, max_depth)):
            node = left(node) + (cell(row_starts + column(node)) > threshold(node))
        total += value(node)
    return total
