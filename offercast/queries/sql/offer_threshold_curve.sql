-- The offers and metrics of the model in service at each threshold.
-- uses: confusion_by_threshold as confusion, weighted_metrics
SELECT
    threshold_percent, true_positives + false_positives AS offered_rows,
    row_count, true_positives, false_positives, false_negatives, true_negatives,
    accuracy, weighted_precision, weighted_recall, weighted_f1
FROM weighted_metrics
