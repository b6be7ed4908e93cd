-- The confusion counts of the model in service at each threshold.
-- uses: model_frame as model_input, incumbent as models, model_scores
SELECT
    mark::INTEGER AS threshold_percent,
    count(*) AS row_count,
    count(*) FILTER (label = 1 AND probability > mark / 100) AS true_positives,
    count(*) FILTER (label = 0 AND probability > mark / 100) AS false_positives,
    count(*) FILTER (label = 1 AND probability <= mark / 100) AS false_negatives,
    count(*) FILTER (label = 0 AND probability <= mark / 100) AS true_negatives
FROM model_scores, range(5, 100, 5) AS marks(mark)
GROUP BY ALL
