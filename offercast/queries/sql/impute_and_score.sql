-- The filled batch, scored by the model in service.
-- uses: filled_batch as model_input, incumbent as models, model_scores
SELECT * EXCLUDE (row_no, model_id, model_family, probability), probability FROM model_scores
