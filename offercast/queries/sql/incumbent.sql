-- The model in service.
SELECT * FROM saved_models ORDER BY model_id LIMIT 1
