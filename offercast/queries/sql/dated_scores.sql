-- Upstream scores with their month, their key and only finite probabilities.
SELECT
    CASE WHEN cutoff >= 100000 THEN
        try_cast(left(cutoff::VARCHAR, 4) || '-' || substr(cutoff::VARCHAR, 5, 2) || '-01' AS DATE) END AS data_month,
    customer_id || '#' || obligation_id || '#' || data_month AS panel_key,
    CASE WHEN isfinite(p_propensity) THEN p_propensity END AS p_propensity,
    CASE WHEN isfinite(p_early_alert) THEN p_early_alert END AS p_early_alert,
    CASE WHEN isfinite(p_self_cure) THEN p_self_cure END AS p_self_cure,
    * EXCLUDE (customer_id, obligation_id, cutoff, p_propensity, p_early_alert, p_self_cure)
FROM obligation_scores
