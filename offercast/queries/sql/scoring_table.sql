-- The scoring spine with its payments, profile and upstream scores.
-- uses: scoring_payment_lag, latest_customer_snapshot, dated_scores
SELECT
    lagged.*, customer_type, income, assets, segment, subsegment, expenses, net_worth, min_wage,
    batch, p_propensity, p_early_alert, p_self_cure
FROM scoring_payment_lag AS lagged
LEFT JOIN dated_scores USING (panel_key)
LEFT JOIN latest_customer_snapshot USING (customer_id)
