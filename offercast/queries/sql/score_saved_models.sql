-- The filled batch, scored by every saved model.
-- uses: filled_batch as model_input, all_models as models, model_scores
SELECT
    panel_key, origin_obligation_id, model_id, prediction, probability,
    prediction = first(prediction) OVER (PARTITION BY row_no ORDER BY model_id) AS agrees
FROM model_scores
