-- The monthly metrics of each supplied probability.
-- uses: confusion_by_upstream_score as confusion, weighted_metrics
SELECT score_name, period, row_count, accuracy, weighted_precision, weighted_recall, weighted_f1
FROM weighted_metrics
