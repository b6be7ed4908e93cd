-- The published ids, labels and five-place probabilities.
-- uses: impute_and_score
SELECT
    customer_id || '#' || origin_obligation_id || '#' || obligation_id AS id,
    prediction AS label,
    probability::DECIMAL(6, 5) AS probability
FROM impute_and_score
