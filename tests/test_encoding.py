import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC
from pyspark.sql.functions import col, when

from offercast.ml.encoding import (
    feature_array,
    fit_scaling,
    fit_vocabularies,
    indicator_array,
)
from offercast.ml.selection import PART_COLUMN, LabelledRows, select_columns
from offercast.ml.stages import build_classifier_pipeline
from offercast.plans.feature_reports import (
    column_ranking,
    column_variances,
    feature_drift,
)
from offercast.schemas import FeatureSpec
from tests.comparing import assert_same_rows
from tests.samples import SMALL_SPEC, make_labelled_rows, table

pytestmark = pytest.mark.usefixtures("spark")


def names(columns) -> list[str]:
    return [column.name for column in columns]


def test_scaling_uses_population_stddev_and_maps_constants_to_zero():
    df = table("a double, b double", [(1.0, 0.1), (2.0, 0.1), (3.0, 0.1)])
    scaled = [
        row[0]
        for row in df.select(feature_array(fit_scaling(df, ["a", "b"]))).collect()
    ]
    assert [a for a, _ in scaled] == pytest.approx([-(1.5**0.5), 0, 1.5**0.5])
    assert [b for _, b in scaled] == [0, 0, 0]


def test_unseen_category_encodes_as_all_zeros():
    vocabularies = fit_vocabularies(
        table("a string, b string", [("2", "x"), ("10", "x"), ("", "x")]), ["a", "b"]
    )
    batch_df = table("a string, b string", [("", "x"), ("2", "X"), ("z", None)])
    encoded = [
        row[0] for row in batch_df.select(indicator_array(vocabularies)).collect()
    ]
    assert encoded == [[1, 0, 0, 1], [0, 0, 1, 0], [0, 0, 0, 0]]


def test_ranking_distinguishes_highly_predictive_features(spark):
    rng = np.random.default_rng(0)
    label = np.arange(20_000, dtype=np.int32) % 2
    columns = {
        name: rng.normal(effect_size * label)
        for name, effect_size in {"a": 0.5, "b": 3.0, "c": 1.0}.items()
    }
    df = spark.createDataFrame(pa.table(columns | {"label": label}))
    training_set = select_columns(df, FeatureSpec(numeric=("a", "b", "c")))
    assert names(training_set.ranking) == ["b", "c", "a"]
    assert names(training_set.columns(3)) == ["a", "b", "c"]


def test_ranking_prefers_perfect_predictor_drops_constants_and_breaks_ties_by_later_column():
    values = [
        (0.1, 0.7 + label, word, label)
        for word, label in zip("aabbbba", [0, 0, 0, 1, 1, 1, 1], strict=True)
    ]
    df = table("constant double, perfect double, word string, label int", values)
    ranking = column_ranking(df, FeatureSpec(("constant", "perfect"), ("word",)), k=2)
    f_value = 125 / 119
    assert_same_rows(
        ranking,
        [
            ("perfect", 2, None, True),
            ("word=a", 3, f_value, False),
            ("word=b", 4, f_value, True),
        ],
    )


def test_ranking_selects_last_columns_for_single_class_input():
    df = table(
        "a double, b double, label int", [(1.0, 5.0, 1), (2.0, 4.0, 1), (4.0, 4.0, 1)]
    )
    assert_same_rows(
        column_ranking(df, FeatureSpec(("a", "b")), k=1),
        [("a", 1, None, False), ("b", 2, None, True)],
    )


def test_pooled_statistics_match_direct_computation():
    df = make_labelled_rows(300).withColumn(
        PART_COLUMN, (col("panel_key") % 3).cast("int")
    )
    # Large offsets would cause catastrophic cancellation if the variance were pooled from raw sums of squares.
    df = df.withColumn("noise", col("noise") + 1e9 + col(PART_COLUMN))
    df = df.withColumn(
        "color", when(col(PART_COLUMN) == 1, "only here").otherwise(col("color"))
    )
    pooled, _ = LabelledRows(df, SMALL_SPEC).training_sets([{0, 2}, {1}], 10)
    direct = select_columns(df.filter(col(PART_COLUMN) != 1), SMALL_SPEC, 10)

    assert names(pooled.ranking) == names(direct.ranking)
    assert_same_rows(
        *(
            [(c.name, c.center, c.spread) for c in result.ranking]
            for result in (pooled, direct)
        ),
        1e-6,
    )


def test_constant_column_has_zero_variance_despite_rounding_error():
    df = table(
        "amount double, word string", [(0.1, "a")] * 7 + [(0.3, "b")] * 3
    ).repartition(3)
    spec = FeatureSpec(("amount",), ("word",))
    report = column_variances(df, spec, "word").collect()

    assert [(row.variance, row.kept) for row in report if row.word] == [
        (0.0, False)
    ] * 6
    assert all(row.kept for row in report if row.word is None)
    drift = feature_drift(df.filter("word = 'a'"), df.limit(0), spec)
    assert_same_rows(
        drift, [("amount", 0.1, 0.0, None, None), ("word=a", 1.0, 0.0, None, None)]
    )


def test_pipeline_fits_and_saves_with_any_classifier(tmp_path):
    df = make_labelled_rows(400)
    fitted_model = build_classifier_pipeline(
        LinearSVC(maxIter=10), SMALL_SPEC, k=2
    ).fit(df)
    fitted_model.save(f"{tmp_path}/model")
    loaded_model = PipelineModel.load(f"{tmp_path}/model")

    assert loaded_model.stages[0].columns == fitted_model.stages[0].columns
    assert (
        loaded_model.transform(make_labelled_rows(400, seed=1))
        .filter("prediction = label")
        .count()
        > 300
    )
