import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from offercast.operators.metrics import METRICS, classification_metrics
from tests.samples import table

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize(
    "pairs",
    [
        [(1, 1), (1, 0), (1, 0), (0, 0), (0, 0)],
        [(1, 0), (0, 0), (0, 0)],
        [(1, 1), (1, 0)],
        [(0, 1), (1, 0)],
    ],
    ids=["mixed", "one never predicted", "zero never true", "all wrong"],
)
def test_metrics_match_mllib(pairs):
    df = table("label double, prediction double", pairs)
    metric_names = ("accuracy", "weightedPrecision", "weightedRecall", "f1")
    expected = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(df)
        for name in metric_names
    ]
    assert list(classification_metrics(df).select(*METRICS).first()) == pytest.approx(
        expected
    )
