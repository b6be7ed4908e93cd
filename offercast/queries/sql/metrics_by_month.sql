-- The monthly metrics of the model in service.
-- uses: confusion_by_month as confusion, weighted_metrics
SELECT
    period, row_count, true_positives, false_positives, false_negatives, true_negatives,
    accuracy, weighted_precision, weighted_recall, weighted_f1
FROM weighted_metrics
