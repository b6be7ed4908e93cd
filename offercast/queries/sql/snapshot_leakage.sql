-- The training rows whose profile is dated after their outcome month.
-- uses: training_table, snapshot_months
SELECT
    period,
    count(*) AS row_count,
    count(*) FILTER (ingestion_month > period) AS future_rows,
    count(DISTINCT customer_id) FILTER (ingestion_month > period) AS future_customers,
    count(*) FILTER (ingestion_month IS NULL) AS undated_rows,
    (max(date_diff('month', period, ingestion_month)) FILTER (ingestion_month > period))::INTEGER AS max_months_ahead
FROM training_table
JOIN (SELECT customer_id, snapshot_id FROM latest_customer_snapshot) USING (customer_id)
JOIN (SELECT DISTINCT snapshot_id, ingestion_month FROM snapshot_months) USING (snapshot_id)
GROUP BY period
