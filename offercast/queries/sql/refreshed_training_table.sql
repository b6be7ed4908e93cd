-- The training table, marking the keys with history that was loaded from 2025 on.
-- uses: training_table
SELECT *, panel_key IN (
    SELECT panel_key
    FROM (FROM dated_payments UNION ALL BY NAME FROM dated_scores)
    WHERE loaded_at >= TIMESTAMP '2025-01-01' AND panel_key IS NOT NULL
) AS refreshed
FROM training_table
