"""Hyperparameter tuning for a model family using cross-validation."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from offercast.ml.families import ModelFamily, Hyperparameters, Trial
from offercast.ml.models import MAX_NODES, Model, score_models
from offercast.ml.selection import MAX_FEATURES, PART_COLUMN, LabelledRows
from offercast.operators.combining import union_tables
from offercast.operators.metrics import classification_metrics
from offercast.operators.sampling import FOLDS, SEED, assign_stratified_folds
from offercast.schemas import LABEL, FeatureSpec
from offercast.session import CONCURRENT_JOBS, run_concurrently
from offercast.sizing import create_summary_df
from offercast.sources.folders import stage

# Mean scores are rounded to this many decimals so that floating-point noise cannot break a tie.
_SCORE_DECIMALS = 13
# If refitting every candidate on all rows takes at most this many fits, they run concurrently with the fold fits.
# Models too large to fit in memory together would have to queue, so in that case only the best one is refitted.
_MAX_EARLY_REFITS = 2


@dataclass(frozen=True)
class Candidate:
    settings: Hyperparameters
    fold_scores: tuple[float, ...]

    @property
    def mean_score(self) -> float:
        return round(fmean(self.fold_scores), _SCORE_DECIMALS)


@dataclass(frozen=True)
class SearchResult:
    """Grid search result for a family: all candidates, the `chosen` one, and its `model` refitted on all `rows`."""

    family: str
    rows: int
    candidates: tuple[Candidate, ...]
    chosen: Candidate
    model: Model

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per candidate: its hyperparameters, `total_rows`, `fold_scores`, `mean_score` and `chosen`."""
        param_fields = [
            f"{name} {'double' if name == 'learning_rate' else 'int'}"
            for name in self.chosen.settings
        ]
        result_fields = "total_rows bigint, fold_scores array<double>, mean_score double, chosen boolean"
        rows = [
            (
                *c.settings.values(),
                self.rows,
                c.fold_scores,
                c.mean_score,
                c is self.chosen,
            )
            for c in self.candidates
        ]
        return create_summary_df(spark, rows, ", ".join([*param_fields, result_fields]))


class CrossValidation:
    """Stratified folds of a materialized model frame, shared by all candidates of all families.

    Scaling, vocabularies and the column ranking are fitted once per fold, with that fold's rows held out.
    The ranking is reused for every `k`. Folds are written to `scratch`, which defaults to the shared folder.
    """

    def __init__(
        self,
        df: DataFrame,
        spec: FeatureSpec,
        folds: int = FOLDS,
        max_features: int = MAX_FEATURES,
        seed: int = SEED,
        scratch: str | None = None,
    ):
        folds_df = assign_stratified_folds(df, LABEL, folds, seed).withColumnRenamed(
            "fold", PART_COLUMN
        )
        staged_df = stage(
            folds_df.select(*spec.features, LABEL, PART_COLUMN), scratch, PART_COLUMN
        )
        self.source = LabelledRows(
            staged_df, spec, scratch, CONCURRENT_JOBS.get(df.sparkSession)
        )
        if len(self.source.parts) < folds:
            raise ValueError(
                f"{folds} folds need at least as many rows, but there are {len(self.source.parts)}"
            )
        self.max_features = max_features
        all_folds = set(range(folds))
        part_sets = [all_folds, *(all_folds - {fold} for fold in range(folds))]
        self.all_rows, *self.without_fold = self.source.training_sets(
            part_sets, max_features
        )

    def tune(self, family: ModelFamily, metric: str = "accuracy") -> SearchResult:
        """Run a grid search and refit the candidate with the best mean `metric` across folds. Ties go to the first."""
        grid = family.candidates(self.max_features)
        trials = [
            Trial(training, params) for params in grid for training in self.without_fold
        ]
        refits = [Trial(self.all_rows, params) for params in grid]
        # Use at least two workers so that one model can train while another is scored.
        workers = max(2, MAX_NODES // max(map(family.most_nodes, refits)))
        if (
            len(family.share_work(refits)) <= _MAX_EARLY_REFITS
            and len(family.share_work(trials + refits)) <= workers
        ):
            trials += refits

        scores, factories = {}, {}
        jobs = [
            partial(self._try, family, group, metric)
            for group in family.share_work(trials)
        ]
        for group_scores, group_factories in run_concurrently(
            self.source.rows.sparkSession, jobs, workers
        ):
            scores |= group_scores
            factories |= group_factories

        folds = range(len(self.without_fold))
        candidates = tuple(
            Candidate(params, tuple(scores[i, *params.values()] for i in folds))
            for params in grid
        )
        best = max(candidates, key=lambda candidate: candidate.mean_score)
        build_model = factories.get(
            tuple(best.settings.values()),
            partial(family.fit, self.all_rows, **best.settings),
        )
        return SearchResult(
            family.name, self.all_rows.labels.total(), candidates, best, build_model()
        )

    def _try(
        self, family: ModelFamily, trials: Sequence[Trial], metric: str
    ) -> tuple[dict, dict]:
        """Fit a group of trials and evaluate each on its held-out fold, all in one job.

        Returns scores keyed by fold and hyperparameters, and factories for refitted models keyed by hyperparameters.
        """
        by_fold = defaultdict(dict)
        factories = {}
        model_ids = {}
        model_id_by_trial = {}
        df = self.source.rows
        with family.fit_together(trials) as fit_results:
            for (training, params), fitted in zip(trials, fit_results, strict=True):
                if training is self.all_rows:
                    factories[tuple(params.values())] = fitted.model
                else:
                    fold, model_id = self.without_fold.index(
                        training
                    ), model_ids.setdefault(fitted, len(model_ids))
                    by_fold[fold][model_id] = fitted
                    model_id_by_trial[fold, *params.values()] = model_id
            scored = [
                score_models(df.filter(df[PART_COLUMN] == fold), models, [LABEL])
                for fold, models in by_fold.items()
            ]
            metric_rows = (
                classification_metrics(union_tables(scored), ["model_id"]).collect()
                if scored
                else []
            )
        scores = {row.model_id: row[metric] for row in metric_rows}
        return {
            key: scores[model_id] for key, model_id in model_id_by_trial.items()
        }, factories
