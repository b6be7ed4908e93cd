-- The training table with the newest profile that is dated before each outcome's month.
-- uses: training_payment_lag, dated_scores, snapshot_months
WITH
    monthly AS (
        SELECT DISTINCT ON (customer_id, ingestion_month) *
        FROM customer_snapshots JOIN snapshot_months USING (snapshot_id)
        WHERE ingestion_month IS NOT NULL
        ORDER BY customer_id, ingestion_month, ingestion_day DESC NULLS LAST, snapshot_id DESC
    )
SELECT
    lagged.*, customer_type,
    CASE WHEN isfinite(income) THEN income END AS income,
    CASE WHEN isfinite(assets) THEN assets END AS assets,
    segment,
    CASE WHEN upper(subsegment) IN ('PEQUENA', 'PEQUE#O') THEN 'PEQUE#O' ELSE subsegment END AS subsegment,
    CASE WHEN isfinite(expenses) THEN expenses END AS expenses,
    CASE WHEN isfinite(net_worth) THEN net_worth END AS net_worth,
    CASE WHEN isfinite(min_wage) THEN min_wage END AS min_wage,
    batch, p_propensity, p_early_alert, p_self_cure
FROM training_payment_lag AS lagged
JOIN dated_scores USING (panel_key)
ASOF JOIN monthly ON lagged.customer_id = monthly.customer_id AND period > ingestion_month
