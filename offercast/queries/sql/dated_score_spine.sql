-- The scoring spine with its month and the key of the month before.
SELECT
    customer_id || '#' || obligation_id || '#' || (outcome_month - INTERVAL 1 MONTH)::DATE AS panel_key,
    customer_id, origin_obligation_id, obligation_id, outcome_month AS period
FROM (
    SELECT *, CASE WHEN period >= 100000 THEN
        try_cast(left(period::VARCHAR, 4) || '-' || substr(period::VARCHAR, 5, 2) || '-01' AS DATE) END AS outcome_month
    FROM score_spine
)
