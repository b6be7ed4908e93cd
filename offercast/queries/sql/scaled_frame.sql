-- The model frame with standardized numbers.
-- uses: model_frame
SELECT * REPLACE (
    coalesce((installment - avg(installment) OVER ())
        / nullif(stddev_pop(installment) OVER (), 0), 0) AS installment,
    coalesce((paid - avg(paid) OVER ())
        / nullif(stddev_pop(paid) OVER (), 0), 0) AS paid,
    coalesce((income - avg(income) OVER ())
        / nullif(stddev_pop(income) OVER (), 0), 0) AS income,
    coalesce((assets - avg(assets) OVER ())
        / nullif(stddev_pop(assets) OVER (), 0), 0) AS assets,
    coalesce((expenses - avg(expenses) OVER ())
        / nullif(stddev_pop(expenses) OVER (), 0), 0) AS expenses,
    coalesce((net_worth - avg(net_worth) OVER ())
        / nullif(stddev_pop(net_worth) OVER (), 0), 0) AS net_worth,
    coalesce((p_propensity - avg(p_propensity) OVER ())
        / nullif(stddev_pop(p_propensity) OVER (), 0), 0) AS p_propensity,
    coalesce((p_early_alert - avg(p_early_alert) OVER ())
        / nullif(stddev_pop(p_early_alert) OVER (), 0), 0) AS p_early_alert,
    coalesce((p_self_cure - avg(p_self_cure) OVER ())
        / nullif(stddev_pop(p_self_cure) OVER (), 0), 0) AS p_self_cure
)
FROM model_frame
