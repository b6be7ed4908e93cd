-- Each customer's newest profile and their number of snapshots.
-- uses: latest_customer_snapshot
SELECT *
FROM latest_customer_snapshot
JOIN (SELECT customer_id, count(*) AS rows_seen FROM customer_snapshots GROUP BY ALL) USING (customer_id)
