-- Snapshots with missing categories replaced by the most frequent value.
SELECT
    snapshot_id,
    coalesce(customer_type, (
        SELECT customer_type FROM customer_snapshots GROUP BY 1 ORDER BY count(customer_type) DESC, 1 LIMIT 1
    )) AS customer_type,
    coalesce(segment, (
        SELECT segment FROM customer_snapshots GROUP BY 1 ORDER BY count(segment) DESC, 1 LIMIT 1
    )) AS segment,
    coalesce(subsegment, (
        SELECT subsegment FROM customer_snapshots GROUP BY 1 ORDER BY count(subsegment) DESC, 1 LIMIT 1
    )) AS subsegment,
    (3 - list_count([s.customer_type, s.segment, s.subsegment]))::INTEGER AS missing_cells
FROM customer_snapshots AS s
