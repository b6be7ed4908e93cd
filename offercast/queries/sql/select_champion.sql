-- Who is champion after each saved model has had its turn.
-- uses: evaluation_report
SELECT
    model_id, weighted_f1,
    coalesce(weighted_f1 > (SELECT max(weighted_f1) FROM evaluation_report WHERE model_id < turn.model_id), false)
        AS promoted,
    (
        SELECT model_id FROM evaluation_report WHERE model_id <= turn.model_id
        ORDER BY weighted_f1 DESC, model_id LIMIT 1
    ) AS champion_id
FROM evaluation_report AS turn
