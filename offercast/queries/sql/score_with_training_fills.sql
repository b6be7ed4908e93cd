-- The batch, filled from the training table and scored by the model in service.
-- uses: whole_training_table as fill_source, whole_batch as fill_target
-- uses: filled_rows as model_input, incumbent as models, model_scores
SELECT panel_key, customer_id, origin_obligation_id, obligation_id, period, prediction, probability
FROM model_scores
