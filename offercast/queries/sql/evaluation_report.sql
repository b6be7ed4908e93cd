-- The metrics of every saved model.
-- uses: confusion_by_model as confusion, weighted_metrics
SELECT
    model_id, model_family, row_count, true_positives, false_positives, false_negatives, true_negatives,
    accuracy, weighted_precision, weighted_recall, weighted_f1
FROM weighted_metrics
