-- The expected and the observed share of label 1 in each tenth of each saved model's range.
-- uses: model_frame as model_input, all_models as models, model_scores
SELECT
    model_id,
    least(floor(probability * 10) + 1, 10)::INTEGER AS band,
    count(*) AS row_count,
    avg(probability) AS mean_probability,
    avg(label) AS observed_share
FROM model_scores
GROUP BY ALL
