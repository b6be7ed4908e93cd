-- The confusion counts and changed predictions of the model in service without each source.
-- uses: frames_without_a_source as model_input, incumbent as models, model_scores
SELECT
    missing_source,
    count(*) AS row_count,
    count(*) FILTER (prediction <> when_complete) AS changed_rows,
    count(*) FILTER (label = 1 AND prediction = 1) AS true_positives,
    count(*) FILTER (label = 0 AND prediction = 1) AS false_positives,
    count(*) FILTER (label = 1 AND prediction = 0) AS false_negatives,
    count(*) FILTER (label = 0 AND prediction = 0) AS true_negatives
FROM (
    SELECT *, max(prediction) FILTER (missing_source IS NULL) OVER (PARTITION BY frame_row) AS when_complete
    FROM model_scores
)
GROUP BY ALL
