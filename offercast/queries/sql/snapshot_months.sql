-- The months in which each snapshot was taken and last edited.
SELECT
    snapshot_id,
    CASE WHEN snapshot_year BETWEEN 1 AND 9999 AND snapshot_month BETWEEN 1 AND 12 THEN
        make_date(snapshot_year, snapshot_month, 1) END AS ingestion_month,
    CASE WHEN last_maintained >= 100000 THEN
        try_cast(left(last_maintained::VARCHAR, 4) || '-' || substr(last_maintained::VARCHAR, 5, 2) || '-01' AS DATE)
    END AS maintained_month
FROM customer_snapshots
