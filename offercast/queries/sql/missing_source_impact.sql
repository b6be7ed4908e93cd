-- The offers and metrics of the model in service without each source.
-- uses: confusion_by_missing_source as confusion, weighted_metrics
SELECT
    missing_source, row_count, true_positives + false_positives AS offered_rows, changed_rows,
    accuracy, weighted_precision, weighted_recall, weighted_f1
FROM weighted_metrics
