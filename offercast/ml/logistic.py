"""L2-regularized logistic regression that fits many training sets in shared passes over the data.

A hyperparameter search needs dozens of fits with a few columns each. Fitting them separately would scan the data
hundreds of times. Newton's method converges in a few passes, and each pass aggregates the statistics for all fits.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode

from offercast.ml.encoding import EncodedColumn
from offercast.ml.kernels import LogisticPoint, logistic_sums
from offercast.ml.models import LogisticModel
from offercast.ml.selection import PART_COLUMN, TrainingSet
from offercast.schemas import LABEL
from offercast.session import register_module_by_value

register_module_by_value(logistic_sums)

_MAX_ITERATIONS = 100
# Convergence is quadratic near the minimum, so stop after a step this small.
_STEP_TOLERANCE = 1e-4
_LOSS_TOLERANCE = 1e-10


def fit_logistic(requests: Sequence[tuple[TrainingSet, int]]) -> list[LogisticModel]:
    """Fit one model per (training set, k) pair on the top k columns. All training sets must share one source.

    Each model minimizes the total log loss plus half the sum of its squared weights; the intercept
    is not penalized.
    """
    if not requests:
        return []
    fits = [_NewtonFit(training, training.columns(k)) for training, k in requests]
    inputs = {column.name: column for fit in fits for column in fit.columns}
    feature_cols = [
        column.unscaled().alias(f"x{i}") for i, column in enumerate(inputs.values())
    ]
    train_df = requests[0][0].source.rows.select(PART_COLUMN, LABEL, *feature_cols)

    for _ in range(_MAX_ITERATIONS):
        active_fits = [fit for fit in fits if not fit.converged]
        if not active_fits:
            return [fit.model() for fit in fits]
        sums = _sum_over_rows(
            train_df, [fit.point(list(inputs)) for fit in active_fits]
        )
        for fit, fit_sums in zip(active_fits, sums, strict=True):
            fit.advance(fit_sums)
    raise RuntimeError(f"the logistic fit did not converge in {_MAX_ITERATIONS} passes")


def _sum_over_rows(df: DataFrame, points: Sequence[LogisticPoint]) -> list[np.ndarray]:
    partition_sums = df.mapInArrow(
        partial(logistic_sums, points=points), "point int, sums array<double>"
    )
    totals = (
        partition_sums.select("point", posexplode("sums"))
        .groupBy("point", "pos")
        .agg(F.sum("col"))
    )
    sums = [[] for _ in points]
    for point_idx, _, total in sorted(totals.collect()):
        sums[point_idx].append(total)
    return [np.array(values) for values in sums]


class _NewtonFit:
    """Newton solver state for one model. A step that increases the loss is halved and retried."""

    def __init__(self, training: TrainingSet, columns: tuple[EncodedColumn, ...]):
        label_counts = training.labels
        if len(label_counts) < 2:
            reason = (
                f"only one label occurs, {min(label_counts)}"
                if label_counts
                else "there are no rows"
            )
            raise ValueError(
                f"a logistic model needs rows of both labels, but {reason}"
            )
        self.parts = sorted(training.parts)
        self.columns = columns
        self.accepted = np.array(
            [math.log(label_counts[1] / label_counts[0]), *(0.0 for _ in columns)]
        )
        self.accepted_loss = math.inf
        self.step = np.zeros_like(self.accepted)
        self.converged = False

    def point(self, input_names: list[str]) -> LogisticPoint:
        return LogisticPoint(
            parts=self.parts,
            inputs=[input_names.index(column.name) for column in self.columns],
            center=np.array([column.center for column in self.columns]),
            spread=np.array([column.spread for column in self.columns]),
            coefficients=self.accepted + self.step,
        )

    def advance(self, sums: np.ndarray) -> None:
        candidate = self.accepted + self.step
        (loss,), gradient, hessian = np.split(sums, [1, 1 + len(candidate)])
        penalty = np.diag([0.0, *(1.0 for _ in self.columns)])
        loss += candidate @ penalty @ candidate / 2
        if loss > self.accepted_loss * (1 + _LOSS_TOLERANCE):
            self.step /= 2
            return
        self.accepted, self.accepted_loss = candidate, loss
        self.step = -np.linalg.solve(
            hessian.reshape(penalty.shape) + penalty, gradient + penalty @ candidate
        )
        self.converged = np.abs(self.step).max() < _STEP_TOLERANCE

    def model(self) -> LogisticModel:
        intercept, *weights = (self.accepted + self.step).tolist()
        return LogisticModel(intercept, self.columns, tuple(weights))
