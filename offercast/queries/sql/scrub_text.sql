-- The snapshots' text without commas and line feeds.
SELECT
    snapshot_id,
    translate(COLUMNS(['customer_type', 'segment', 'subsegment', 'remarks']), ',' || chr(10), '| ')
FROM customer_snapshots
