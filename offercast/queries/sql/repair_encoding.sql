-- The snapshots' text with misread UTF-8 restored.
-- uses: text_repairs
SELECT
    snapshot_id,
    (SELECT repaired FROM text_repairs WHERE original = s.customer_type) AS customer_type,
    (SELECT repaired FROM text_repairs WHERE original = s.segment) AS segment,
    (SELECT repaired FROM text_repairs WHERE original = s.subsegment) AS subsegment,
    (SELECT repaired FROM text_repairs WHERE original = s.remarks) AS remarks,
    (
        SELECT count(*)
        FROM unnest([s.customer_type, s.segment, s.subsegment, s.remarks]) AS cells(original)
        JOIN text_repairs USING (original)
        WHERE repaired <> original
    )::INTEGER AS repaired_cells
FROM customer_snapshots AS s
