-- The median or most frequent value of each feature, for each fill_group of the fill_source.
SELECT
    fill_group,
    median(installment) AS installment,
    median(paid) AS paid,
    median(income) AS income,
    median(assets) AS assets,
    median(expenses) AS expenses,
    median(net_worth) AS net_worth,
    median(p_propensity) AS p_propensity,
    median(p_early_alert) AS p_early_alert,
    median(p_self_cure) AS p_self_cure,
    (
        SELECT payment_flag FROM fill_source WHERE fill_group = g.fill_group AND payment_flag IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    ) AS payment_flag,
    (
        SELECT customer_type FROM fill_source WHERE fill_group = g.fill_group AND customer_type IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    ) AS customer_type,
    (
        SELECT batch FROM fill_source WHERE fill_group = g.fill_group AND batch IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    ) AS batch,
    (
        SELECT segment FROM fill_source WHERE fill_group = g.fill_group AND segment IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    ) AS segment,
    (
        SELECT subsegment FROM fill_source WHERE fill_group = g.fill_group AND subsegment IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    ) AS subsegment
FROM fill_source AS g
GROUP BY fill_group
