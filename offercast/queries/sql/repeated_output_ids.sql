-- The published ids that occur more than once.
-- uses: impute_and_score
SELECT
    customer_id || '#' || origin_obligation_id || '#' || obligation_id AS id,
    count(*) AS row_count,
    count(DISTINCT period) AS periods,
    min(probability) AS min_probability,
    max(probability) AS max_probability,
    count(DISTINCT prediction) = 2 AS conflicting
FROM impute_and_score
GROUP BY id
HAVING id IS NOT NULL AND row_count > 1
