-- The metrics of the model in service by month and segment.
-- uses: confusion_by_month_segment as confusion, weighted_metrics
SELECT
    period, segment, row_count, true_positives + false_negatives AS positives, mean_probability,
    accuracy, weighted_precision, weighted_recall, weighted_f1
FROM weighted_metrics
