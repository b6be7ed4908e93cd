"""Candidate model families and their hyperparameter search grids."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field, replace
from functools import cache, partial
from itertools import product
from typing import NamedTuple, Self

from pyspark.sql import Column

from offercast.ml.boosting import grow_boosted
from offercast.ml.logistic import fit_logistic
from offercast.ml.models import MAX_DEPTH, Model
from offercast.ml.selection import TrainingSet
from offercast.ml.trees import FittedTrees, grow_forest, grow_tree
from offercast.session import TREE_FIT_ROWS

# The hyperparameters of one candidate. `k` is the number of top-ranked columns to select.
Hyperparameters = Mapping[str, float]

UNLIMITED_DEPTH = 0


class Trial(NamedTuple):
    training: TrainingSet
    settings: Hyperparameters


class TrialResult(NamedTuple):
    """Callables to score rows with a fitted trial and to build a `model` that outlives the fit context."""

    probability: Callable[[], Column]
    model: Callable[[], Model]


@dataclass(frozen=True)
class ModelFamily(ABC):
    name: str
    grid: Mapping[str, Sequence[float]]

    def with_grid(self, **values: Sequence[float]) -> Self:
        """Return a copy with new grid values for the given hyperparameters, which may include `k`."""
        if unknown := sorted(set(values) - {*self.grid, "k"}):
            raise ValueError(
                f"the {self.name} family has no setting {', '.join(unknown)}"
            )
        return replace(
            self,
            grid={
                **self.grid,
                **{name: tuple(options) for name, options in values.items()},
            },
        )

    def candidates(self, max_features: int) -> list[Hyperparameters]:
        """Return all hyperparameter combinations in tie-break order: smaller values first, with `k` compared last."""
        grid = {
            name: sorted(set(values))
            for name, values in self.grid.items()
            if name != "k"
        }
        grid["k"] = [
            k for k in range(1, max_features + 1) if k in self.grid.get("k", [k])
        ]
        if not all(grid.values()):
            raise ValueError(
                f"the {self.name} family has no candidate with at most {max_features} columns"
            )
        return [
            dict(zip(grid, values, strict=True)) for values in product(*grid.values())
        ]

    def fit(self, training: TrainingSet, **params: float) -> Model:
        if not training.labels:
            raise ValueError(f"there are no rows to fit a {self.name} model on")
        with self.fit_together([Trial(training, params)]) as (result,):
            return result.model()

    def most_nodes(self, trial: Trial) -> int:
        """Return an upper bound on the model's node count, used to limit how many fits a search holds at once."""
        return 1

    @abstractmethod
    def share_work(self, trials: Sequence[Trial]) -> list[list[Trial]]:
        """Group trials that can be fitted in a single `fit_together` call."""

    @abstractmethod
    def fit_together(
        self, trials: Sequence[Trial]
    ) -> AbstractContextManager[list[TrialResult]]:
        """Fit a group and yield one result per trial, valid within the context. Identical models share a result."""


@dataclass(frozen=True)
class LogisticFamily(ModelFamily):
    def share_work(self, trials: Sequence[Trial]) -> list[list[Trial]]:
        return [list(trials)]

    @contextmanager
    def fit_together(self, trials: Sequence[Trial]) -> Iterator[list[TrialResult]]:
        models = fit_logistic([(training, params["k"]) for training, params in trials])
        yield [
            TrialResult(model.probability, lambda model=model: model)
            for model in models
        ]


@dataclass(frozen=True)
class TreeFamily(ModelFamily):
    """A tree-based family. For `nested` hyperparameters, one fit at the largest value is truncated for smaller ones."""

    grow: Callable[..., FittedTrees] = field(repr=False)
    nested: tuple[str, ...]

    def share_work(self, trials: Sequence[Trial]) -> list[list[Trial]]:
        groups = defaultdict(list)
        for trial in trials:
            fixed_params = tuple(
                value
                for name, value in trial.settings.items()
                if name not in self.nested
            )
            groups[trial.training, fixed_params].append(trial)
        return list(groups.values())

    def most_nodes(self, trial: Trial) -> int:
        training, params = trial
        row_count = min(
            training.labels.total(),
            TREE_FIT_ROWS.get(training.source.rows.sparkSession),
        )
        return (
            2
            * params.get("trees", 1)
            * min(row_count, 2 ** (params["max_depth"] or MAX_DEPTH))
        )

    @contextmanager
    def fit_together(self, trials: Sequence[Trial]) -> Iterator[list[TrialResult]]:
        param_maps = [
            {**params, "max_depth": params["max_depth"] or MAX_DEPTH}
            for _, params in trials
        ]
        fitted = self.grow(
            trials[0].training,
            **{name: max(p[name] for p in param_maps) for name in param_maps[0]},
        )

        @cache
        def truncate(**limits: int) -> TrialResult:
            return TrialResult(
                partial(fitted.probability, **limits), partial(fitted.model, **limits)
            )

        try:
            yield [
                truncate(**{name: params[name] for name in self.nested})
                for params in param_maps
            ]
        finally:
            fitted.release()


_MAX_DEPTH_GRID = (UNLIMITED_DEPTH, 10, 20, 30)
_NUM_TREES_GRID = (100, 200, 300)
_BOOSTING_GRID = {
    "learning_rate": (0.01, 0.1, 0.2, 0.3),
    "max_depth": (3, 5, 7, 10),
    "trees": _NUM_TREES_GRID,
}

LOGISTIC = LogisticFamily("logistic", {})
FOREST = TreeFamily(
    "forest",
    {"max_depth": _MAX_DEPTH_GRID, "trees": _NUM_TREES_GRID},
    grow_forest,
    ("max_depth", "trees"),
)
TREE = TreeFamily("tree", {"max_depth": _MAX_DEPTH_GRID}, grow_tree, ("max_depth",))
BOOSTED = TreeFamily(
    "boosted",
    _BOOSTING_GRID,
    partial(grow_boosted, max_leaves=31, min_leaf_rows=20),
    ("trees",),
)
BOOSTED_DEPTHWISE = TreeFamily(
    "boosted_depthwise", _BOOSTING_GRID, grow_boosted, ("trees",)
)

# The default challenger families, in evaluation order.
DEFAULT_FAMILIES = (LOGISTIC, FOREST, TREE, BOOSTED)
FAMILIES = {family.name: family for family in (*DEFAULT_FAMILIES, BOOSTED_DEPTHWISE)}
