"""Binary classification metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from offercast.functions.numbers import safe_divide
from offercast.schemas import LABEL

# The (label, prediction) pair for each confusion matrix cell.
_CONFUSION_CELLS = {
    "true_positives": (1, 1),
    "false_positives": (0, 1),
    "false_negatives": (1, 0),
    "true_negatives": (0, 0),
}
CONFUSION_COUNTS = ("row_count", *_CONFUSION_CELLS)
METRICS = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")


def confusion_counts(row_weight: Column | None = None) -> list[Column]:
    """Build aggregates for the `CONFUSION_COUNTS` of `label` and `prediction`, optionally weighted by `row_weight`."""
    weight = lit(1) if row_weight is None else row_weight
    conditions = {"row_count": lit(True)}
    for name, (actual, predicted) in _CONFUSION_CELLS.items():
        conditions[name] = (col(LABEL) == actual) & (col("prediction") == predicted)
    return [
        zeroifnull(F.sum(when(condition, weight))).alias(name)
        for name, condition in conditions.items()
    ]


def with_metrics(counts_df: DataFrame) -> DataFrame:
    """Add the `METRICS` columns to a DataFrame of confusion counts.

    Precision, recall and F1 are computed per class, defaulting to 0 when the denominator is 0, and then
    averaged, weighted by class support.
    """
    row_count, tp, fp, fn, tn = map(col, CONFUSION_COUNTS)
    error_count = fp + fn

    def weighted_average(positive_score: Column, negative_score: Column) -> Column:
        return safe_divide(
            positive_score * (tp + fn) + negative_score * (tn + fp), row_count
        )

    def precision(correct: Column, incorrect: Column) -> Column:
        return safe_divide(correct, correct + incorrect)

    def f1(correct: Column) -> Column:
        return safe_divide(2 * correct, 2 * correct + error_count)

    accuracy = safe_divide(tp + tn, row_count)
    return counts_df.withColumns(
        {
            "accuracy": accuracy,
            "weighted_precision": weighted_average(
                precision(tp, fp), precision(tn, fn)
            ),
            "weighted_recall": accuracy,
            "weighted_f1": weighted_average(f1(tp), f1(tn)),
        }
    )


def classification_metrics(
    df: DataFrame, by: Sequence[str] = (), extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute confusion counts, any `extra_aggs` and the metrics for each group in a single aggregation."""
    return with_metrics(df.groupBy(*by).agg(*confusion_counts(), *extra_aggs))
