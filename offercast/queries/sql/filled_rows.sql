-- The fill_target with its gaps filled from the same fill_group of the fill_source.
-- uses: fill_values
SELECT
    panel_key, customer_id, origin_obligation_id, obligation_id, period,
    coalesce(t.installment, fills.installment) AS installment,
    coalesce(t.paid, fills.paid) AS paid,
    coalesce(t.income, fills.income) AS income,
    coalesce(t.assets, fills.assets) AS assets,
    coalesce(t.expenses, fills.expenses) AS expenses,
    coalesce(t.net_worth, fills.net_worth) AS net_worth,
    coalesce(t.p_propensity, fills.p_propensity) AS p_propensity,
    coalesce(t.p_early_alert, fills.p_early_alert) AS p_early_alert,
    coalesce(t.p_self_cure, fills.p_self_cure) AS p_self_cure,
    coalesce(t.payment_flag, fills.payment_flag) AS payment_flag,
    coalesce(t.customer_type, fills.customer_type) AS customer_type,
    coalesce(t.batch, fills.batch) AS batch,
    coalesce(t.segment, fills.segment) AS segment,
    coalesce(t.subsegment, fills.subsegment) AS subsegment
FROM fill_target AS t
JOIN fill_values AS fills USING (fill_group)
