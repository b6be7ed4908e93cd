-- The training rows that a model can use.
-- uses: repaired_training_table
SELECT
    panel_key, period,
    installment, paid, income, assets, expenses, net_worth, p_propensity, p_early_alert, p_self_cure,
    coalesce(payment_flag, 'None') AS payment_flag,
    coalesce(customer_type, 'None') AS customer_type,
    coalesce(batch, 'None') AS batch,
    coalesce(segment, 'None') AS segment,
    coalesce(subsegment, 'None') AS subsegment,
    label
FROM repaired_training_table
WHERE label IN (0, 1)
    AND list_count([
        installment, paid, income, assets, expenses, net_worth, p_propensity, p_early_alert, p_self_cure
    ]) = 9
