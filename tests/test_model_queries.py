"""Test the model training and approximate quantile queries against NumPy references and holdout accuracy."""

import math

import numpy as np
import pandas as pd
import pytest

from offercast.ml.models import score
from offercast.plans.model_inputs import fit_fill_values, model_frame
from offercast.plans.scoring import explain
from offercast.queries import monitoring, scoring, training
from offercast.queries.portfolio import Portfolio
from offercast.schemas import OFFER_FEATURES, ROW_IDS
from tests.comparing import assert_same_rows, run_reference_sql


class DenseLogistic:
    """Reference logistic regression, fitted in memory on the top seven features by ANOVA F-value."""

    def __init__(self, frame: pd.DataFrame):
        self.numbers = frame[list(OFFER_FEATURES.numeric)]
        matrix, label = self.encode(frame), frame["label"].to_numpy()
        matrix = matrix.loc[:, matrix.nunique() > 1]
        label_means = matrix.groupby(label).transform("mean")
        f_values = ((label_means - matrix.mean()) ** 2).sum() / (
            (matrix - label_means) ** 2
        ).sum()
        self.columns = [
            name for name in matrix if name in f_values.nlargest(7, keep="last")
        ]

        x = np.c_[np.ones(len(frame)), matrix[self.columns]]
        penalty = np.diag([0] + [1] * 7)
        self.weights = np.zeros(8)
        hessian_bound = x.T @ x / 4 + penalty
        for _ in range(500):
            gradient = (
                x.T @ (1 / (1 + np.exp(-x @ self.weights)) - label)
                + penalty @ self.weights
            )
            self.weights -= np.linalg.solve(hessian_bound, gradient)

    def encode(self, pdf: pd.DataFrame) -> pd.DataFrame:
        scaled = (pdf[self.numbers.columns] - self.numbers.mean()) / self.numbers.std(
            ddof=0
        )
        return scaled.join(
            pd.get_dummies(
                pdf[list(OFFER_FEATURES.categorical)], prefix_sep="=", dtype=float
            )
        )

    def probability(self, pdf: pd.DataFrame) -> pd.Series:
        matrix = self.encode(pdf).reindex(columns=self.columns, fill_value=0.0)
        return 1 / (1 + np.exp(-self.weights[0] - matrix @ self.weights[1:]))


@pytest.fixture(scope="module")
def frame(data_dir) -> pd.DataFrame:
    return run_reference_sql("model_frame", data_dir).to_pandas()


@pytest.fixture(scope="module")
def dense(frame) -> DenseLogistic:
    return DenseLogistic(frame)


def compute_upstream_accuracy(pdf: pd.DataFrame) -> float:
    return ((pdf["p_propensity"] > 0.5) == pdf["label"]).mean()


def test_feature_effects_match_rescoring_with_each_fill_value(spark, awkward_dir):
    portfolio = Portfolio(spark, awkward_dir)
    features = OFFER_FEATURES.features
    batch_df = spark.createDataFrame(
        run_reference_sql("filled_batch", awkward_dir)
    ).select(*ROW_IDS, *features)
    scoring_df = spark.createDataFrame(run_reference_sql("scoring_table", awkward_dir))
    rows = [row.asDict() for row in batch_df.collect()]
    fill_values = fit_fill_values(scoring_df)
    variants = [
        row | override
        for row in rows
        for override in ({}, *({name: fill_values[name]} for name in features))
    ]
    variants = spark.createDataFrame(variants, batch_df.schema).coalesce(1)

    for model_id, model in (models := portfolio.models()).items():
        expected = []
        probabilities = np.array(
            score(variants, model).select("probability").collect()
        ).reshape(len(rows), -1)
        for row, (base_score, *variant_scores) in zip(
            rows, probabilities.tolist(), strict=True
        ):
            effects = [base_score - variant_score for variant_score in variant_scores]
            top_features = [
                name
                for name, effect in zip(features, effects, strict=True)
                if effect >= max(effects) - 1e-9
            ]
            expected.append(
                (
                    *map(row.get, ROW_IDS),
                    base_score,
                    effects,
                    top_features[0] if max(effects) > 1e-9 else None,
                )
            )
        actual_df = (
            scoring.explain_scores(spark, awkward_dir)
            if model_id == min(models)
            else explain(scoring_df, model)
        )
        assert_same_rows(actual_df, expected)


def run_dense_backtest(frame: pd.DataFrame) -> list[tuple]:
    results = []
    for period, test_pdf in list(frame.groupby("period"))[1:]:
        model = DenseLogistic(train_pdf := frame[frame["period"] < period])
        probabilities = model.probability(test_pdf)
        label = test_pdf["label"]
        confusion = pd.crosstab(label, probabilities > 0.5).to_numpy()
        correct = np.diag(confusion)
        support = confusion.sum(axis=1)
        f1 = np.average(
            2 * correct / (support + confusion.sum(axis=0)), weights=support
        )
        results.append(
            (
                period,
                len(train_pdf),
                len(test_pdf),
                model.columns,
                probabilities.mean(),
                correct.sum() / len(test_pdf),
                f1,
            )
        )
    return results


def test_backtest_returns_no_rows_for_empty_input(spark, empty_dir):
    assert training.out_of_time_backtest(spark, empty_dir).collect() == []


def test_probability_deciles_are_within_rank_error(spark, data_dir):
    scores = (
        run_reference_sql("score_saved_models", data_dir)
        .to_pandas()
        .groupby("model_id")["probability"]
    )
    deciles = monitoring.approx_probability_quantiles(spark, data_dir).collect()

    assert sorted(row[:2] for row in deciles) == [
        (model, p) for model in scores.groups for p in range(10, 100, 10)
    ]
    for model, percentile, row_count, estimate in deciles:
        probabilities = scores.get_group(model)
        assert row_count == len(probabilities)
        assert (probabilities < estimate - 1e-9).sum() <= (
            percentile / 100 + 0.001
        ) * row_count + 1
        assert (probabilities > estimate + 1e-9).sum() <= (
            1.001 - percentile / 100
        ) * row_count + 1
