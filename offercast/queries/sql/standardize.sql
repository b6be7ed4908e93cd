-- The standardized numeric features.
-- uses: scaled_frame
SELECT panel_key, installment, paid, income, assets, expenses, net_worth, p_propensity, p_early_alert, p_self_cure
FROM scaled_frame
