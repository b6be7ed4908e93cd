-- The confusion counts of the model in service, by month.
-- uses: model_frame as model_input, incumbent as models, model_scores
SELECT
    period,
    count(*) AS row_count,
    count(*) FILTER (label = 1 AND prediction = 1) AS true_positives,
    count(*) FILTER (label = 0 AND prediction = 1) AS false_positives,
    count(*) FILTER (label = 1 AND prediction = 0) AS false_negatives,
    count(*) FILTER (label = 0 AND prediction = 0) AS true_negatives
FROM model_scores
GROUP BY ALL
