import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from offercast.operators.imputation import (
    compute_approximate_medians,
    impute_nulls,
    compute_fill_values,
    impute_within_groups,
)
from offercast.operators.medians import compute_exact_medians
from offercast.plans.model_inputs import filled_batch, model_frame, excluded_rows_report
from offercast.queries.monitoring import approx_fill_medians
from offercast.queries.portfolio import Portfolio
from offercast.schemas import OFFER_FEATURES, FeatureSpec
from offercast.session import BROADCAST_ROWS
from offercast.sources.folders import stage
from tests.comparing import assert_same_rows, run_reference_sql
from tests.samples import table

pytestmark = pytest.mark.usefixtures("spark")


def test_medians_are_exact_for_any_distribution(spark, any_size):
    rng, size = np.random.default_rng(3), 12_000
    columns = {
        "smooth": rng.normal(size=size),
        "heavy_tailed": rng.standard_cauchy(size) ** 9,
        "mostly_zero": np.where(rng.random(size) < 0.6, 0.0, rng.random(size)),
        "two_halves": np.repeat([-1e300, 3e300], size // 2),
        "tie_below_middle": np.r_[np.zeros(size // 2), rng.random(size // 2)],
        "tie_ends_on_middle": np.r_[np.zeros(size // 2 + 1), rng.random(size // 2 - 1)],
        "tie_starts_on_middle": np.r_[
            np.ones(size // 2 + 1), rng.random(size // 2 - 1)
        ],
        "odd_count": np.r_[rng.random(size - 3), math.nan, math.inf, -math.inf],
        "one_value": np.r_[7.0, np.full(size - 1, math.nan)],
        "constant": np.full(size, 0.1),
    }
    df = stage(
        spark.createDataFrame(pa.table(columns | {"no_value": np.full(size, math.nan)}))
    )
    medians = dict(compute_exact_medians(df, df.columns).collect())
    assert medians == {
        name: np.median(values[np.isfinite(values)]) for name, values in columns.items()
    }


def test_nulls_are_imputed_with_interpolated_median_and_smallest_mode():
    values = [(1.0, "😀", None), (2.0, "￮", None), (3.0, "😀", None), (10.0, "￮", None)]
    df = table(
        "amount double, word string, void string", values + [(None, None, None)] * 3
    )
    fill_values = compute_fill_values(df, FeatureSpec(("amount",), ("word", "void")))
    assert fill_values == {"amount": 2.5, "word": "￮"}
    assert_same_rows(impute_nulls(df, fill_values), values + [(2.5, "￮", None)] * 3)


@pytest.mark.parametrize(
    "broadcast_rows", ["100", "1"], ids=["few groups", "too many groups to broadcast"]
)
def test_imputation_uses_per_group_statistics(any_size, configure, broadcast_rows):
    configure({BROADCAST_ROWS.key: broadcast_rows})
    observed_rows = [(1, 1.0, "a"), (1, 2.0, ""), (1, 9.0, ""), (None, 5.0, "b")]
    df = table(
        "month int, amount double, word string",
        observed_rows + [(m, None, None) for m in (1, 2, None)],
    )
    imputed_df = impute_within_groups(
        df, FeatureSpec(("amount",), ("word",)), ["month"]
    )
    assert_same_rows(
        imputed_df, observed_rows + [(1, 2.0, ""), (2, None, None), (None, 5.0, "b")]
    )


def test_approximate_median_is_null_for_empty_or_all_missing_input():
    df = table("amount double", [(None,), (math.nan,)])
    assert_same_rows(
        compute_approximate_medians(df, ["amount"]), [("amount", 0, 2, None)]
    )
    assert_same_rows(
        compute_approximate_medians(df.limit(0), ["amount"]), [("amount", 0, 0, None)]
    )


def test_approximate_medians_are_within_rank_error_bound(spark, data_dir):
    scoring_table = run_reference_sql("scoring_table", data_dir)
    estimates = approx_fill_medians(spark, data_dir).collect()
    assert [row.feature for row in estimates] == list(OFFER_FEATURES.numeric)
    for feature, non_null_count, null_count, estimate in estimates:
        values = scoring_table[feature].drop_null().to_numpy()
        assert (non_null_count, null_count) == (
            len(values),
            scoring_table[feature].null_count,
        )
        assert (
            max((values < estimate).sum(), (values > estimate).sum())
            <= 0.501 * non_null_count + 1
        )


def test_filled_batch_error_lists_all_missing_or_absent_features(spark, awkward_dir):
    batch_df = stage(Portfolio(spark, awkward_dir).scoring_table())
    with pytest.raises(ValueError, match="income, segment"):
        filled_batch(
            batch_df.withColumns({"income": lit(math.nan), "segment": lit(None)})
        )
    with pytest.raises(ValueError, match="absent: paid"):
        filled_batch(batch_df.drop("paid"))


def test_excluded_rows_are_counted_by_column(spark, awkward_dir):
    training_df = stage(Portfolio(spark, awkward_dir).training_table())
    training_pdf = training_df.toPandas()
    report = {
        row.column_name: row.rows_set_aside
        for row in excluded_rows_report(training_df).collect()
    }

    assert report.pop("any") == len(training_pdf) - model_frame(training_df).count()
    assert report.pop("label") == (~training_pdf["label"].isin([0, 1])).sum()
    assert report == training_pdf[list(OFFER_FEATURES.numeric)].isna().sum().to_dict()
    with pytest.raises(ValueError, match="absent: segment, label"):
        model_frame(training_df.drop("segment", "label"))
