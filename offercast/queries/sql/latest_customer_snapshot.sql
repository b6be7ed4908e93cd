-- Each customer's newest profile.
SELECT
    customer_id, snapshot_id, snapshot_year, snapshot_month, ingestion_day, customer_type,
    CASE WHEN isfinite(income) THEN income END AS income,
    CASE WHEN isfinite(assets) THEN assets END AS assets,
    segment,
    CASE WHEN upper(subsegment) IN ('PEQUENA', 'PEQUE#O') THEN 'PEQUE#O' ELSE subsegment END AS subsegment,
    CASE WHEN isfinite(expenses) THEN expenses END AS expenses,
    CASE WHEN isfinite(net_worth) THEN net_worth END AS net_worth,
    CASE WHEN isfinite(min_wage) THEN min_wage END AS min_wage
FROM (
    SELECT DISTINCT ON (customer_id) *
    FROM customer_snapshots
    WHERE customer_id IS NOT NULL
    ORDER BY customer_id, snapshot_year DESC NULLS LAST, snapshot_month DESC NULLS LAST,
        ingestion_day DESC NULLS LAST, snapshot_id DESC
)
