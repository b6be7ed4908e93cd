from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rand

from offercast.ml import tuning
from offercast.ml.families import LOGISTIC, TREE
from offercast.ml.models import score
from offercast.ml.selection import PART_COLUMN, select_columns
from offercast.ml.tuning import CrossValidation
from offercast.schemas import FeatureSpec
from tests.samples import SMALL_SPEC, make_labelled_rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module")
def folds(spark) -> CrossValidation:
    return CrossValidation(make_labelled_rows(600), SMALL_SPEC, folds=3)


def test_candidates_are_listed_in_tie_break_order():
    candidates = TREE.with_grid(max_depth=[10, 0], k=[7, 2, 9]).candidates(7)
    assert [tuple(params.values()) for params in candidates] == [
        (0, 2),
        (0, 7),
        (10, 2),
        (10, 7),
    ]
    with pytest.raises(ValueError, match="no setting trees"):
        TREE.with_grid(trees=[5])


def test_each_fold_is_scored_by_model_trained_on_other_folds(folds):
    search = folds.tune(LOGISTIC)
    df = folds.source.rows
    fold_model = LOGISTIC.fit(
        select_columns(df.filter(col(PART_COLUMN) != 1), SMALL_SPEC), k=3
    )
    scored_df = score(df.filter(col(PART_COLUMN) == 1), fold_model)

    assert (
        search.candidates[2].fold_scores[1]
        == scored_df.filter("prediction = label").count() / scored_df.count()
    )
    best_score = max(candidate.mean_score for candidate in search.candidates)
    assert search.chosen is next(
        candidate
        for candidate in search.candidates
        if candidate.mean_score == best_score
    )
    refit_model = LOGISTIC.fit(select_columns(df, SMALL_SPEC), **search.chosen.settings)
    assert search.model.weights == pytest.approx(refit_model.weights)


def test_first_candidate_is_chosen_when_scores_tie(spark, folds):
    report = (
        folds.tune(TREE.with_grid(max_depth=[0, 30], k=[1])).report(spark).collect()
    )
    assert [(row.max_depth, row.total_rows, row.chosen) for row in report] == [
        (0, 600, True),
        (30, 600, False),
    ]
    assert report[0].fold_scores == report[1].fold_scores


def test_cross_validation_rejects_too_few_rows():
    with pytest.raises(ValueError, match="5 folds need"):
        CrossValidation(make_labelled_rows(3), SMALL_SPEC)


def test_only_best_candidate_is_refitted_for_large_models(folds, monkeypatch):
    refit_params = []

    def grow_spy(training, **params):
        if training is folds.all_rows:
            refit_params.append(params)
        return TREE.grow(training, **params)

    monkeypatch.setattr(tuning, "MAX_NODES", 1)
    search = folds.tune(
        replace(TREE, grow=grow_spy).with_grid(max_depth=[1, 2], k=[1, 2])
    )
    assert refit_params == [search.chosen.settings]
    assert [len(candidate.fold_scores) for candidate in search.candidates] == [3] * 4


def test_grid_search_fits_share_task_budget_of_single_fit():
    features = {
        name: rand(seed) for seed, name in zip((10, 200, 3000), "xyz", strict=True)
    }
    df = make_labelled_rows(20_000).withColumns(features)
    spec = FeatureSpec(tuple(features))
    standalone_training = select_columns(df, spec)
    cv_training = CrossValidation(df, spec, folds=2).all_rows

    for training, k, num_partitions in [
        (standalone_training, 3, 3),
        (standalone_training, 1, 1),
        (cv_training, 3, 1),
    ]:
        merged_df = training.binned().merged(training.columns(k))
        assert (
            merged_df.rdd.getNumPartitions(),
            merged_df.agg(F.sum("weight")).first()[0],
        ) == (num_partitions, 20_000)
