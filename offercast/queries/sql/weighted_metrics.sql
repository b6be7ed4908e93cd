-- The confusion counts with their accuracy and weighted precision, recall and F1.
WITH
    rates AS (
        SELECT *,
            (true_positives + false_negatives) / row_count AS share_1,
            (true_negatives + false_positives) / row_count AS share_0,
            true_positives / greatest(true_positives + false_positives, 1) AS precision_1,
            true_negatives / greatest(true_negatives + false_negatives, 1) AS precision_0,
            true_positives / greatest(true_positives + false_negatives, 1) AS recall_1,
            true_negatives / greatest(true_negatives + false_positives, 1) AS recall_0
        FROM confusion
    )
SELECT *,
    (true_positives + true_negatives) / row_count AS accuracy,
    share_1 * precision_1 + share_0 * precision_0 AS weighted_precision,
    share_1 * recall_1 + share_0 * recall_0 AS weighted_recall,
    share_1 * coalesce(2 * precision_1 * recall_1 / nullif(precision_1 + recall_1, 0), 0)
        + share_0 * coalesce(2 * precision_0 * recall_0 / nullif(precision_0 + recall_0, 0), 0) AS weighted_f1
FROM rates
