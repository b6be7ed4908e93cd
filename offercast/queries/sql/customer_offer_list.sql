-- The customers with a predicted taker, and the obligation to lead with.
-- uses: impute_and_score
SELECT
    customer_id, period,
    count(DISTINCT obligation_id) AS scored_obligations,
    count(DISTINCT obligation_id) FILTER (prediction = 1) AS offered_obligations,
    first(obligation_id ORDER BY probability::DECIMAL(6, 5) DESC, obligation_id) FILTER (prediction = 1)
        AS best_obligation_id,
    max(probability::DECIMAL(6, 5)) FILTER (prediction = 1) AS best_probability
FROM impute_and_score
WHERE panel_key IS NOT NULL
GROUP BY customer_id, period
HAVING offered_obligations > 0
