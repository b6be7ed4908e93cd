-- The faults of each source.
WITH
    checked AS (
        SELECT 'train_spine' AS source_table, customer_id IS NULL OR obligation_id IS NULL AS null_id,
            period AS compact, label IS NULL OR label NOT IN (0, 1) AS bad_label, []::DOUBLE[] AS numbers
        FROM train_spine
        UNION ALL
        SELECT 'score_spine', customer_id IS NULL OR obligation_id IS NULL, period, false, []
        FROM score_spine
        UNION ALL
        SELECT 'payments', customer_id IS NULL OR obligation_id IS NULL, cutoff, false, [installment, paid]
        FROM payments
        UNION ALL
        SELECT 'obligation_scores', customer_id IS NULL OR obligation_id IS NULL, cutoff, false,
            [p_propensity, p_early_alert, p_self_cure]
        FROM obligation_scores
        UNION ALL
        SELECT 'customer_snapshots', customer_id IS NULL,
            CASE WHEN snapshot_year BETWEEN 1 AND 9999 AND snapshot_month BETWEEN 1 AND 12 THEN 200001 END, false,
            [income, assets, expenses, net_worth, min_wage]
        FROM customer_snapshots
    ),
    flagged AS (
        SELECT *,
            NOT coalesce(regexp_matches(compact::VARCHAR, '^[0-9]{4}(0[1-9]|1[0-2])'), false) AS bad_month,
            len([n FOR n IN numbers IF n IS NULL OR NOT isfinite(n)]) > 0 AS missing_number
        FROM checked
    ),
    distinct_counts(source_table, distinct_rows) AS (
        VALUES
            ('train_spine', (SELECT count(*) FROM (SELECT DISTINCT * FROM train_spine))),
            ('score_spine', (SELECT count(*) FROM (SELECT DISTINCT * FROM score_spine))),
            ('payments', (SELECT count(*) FROM (SELECT DISTINCT * FROM payments))),
            ('obligation_scores', (SELECT count(*) FROM (SELECT DISTINCT * FROM obligation_scores))),
            ('customer_snapshots', (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_snapshots)))
    )
SELECT
    source_table,
    count(null_id) AS row_count,
    count(*) FILTER (null_id) AS null_id_rows,
    count(*) FILTER (bad_month) AS bad_month_rows,
    count(*) FILTER (bad_label) AS bad_label_rows,
    count(*) FILTER (null_id OR bad_month OR bad_label) AS faulty_rows,
    count(*) FILTER (missing_number) AS missing_number_rows,
    row_count - distinct_rows AS repeated_rows
FROM distinct_counts LEFT JOIN flagged USING (source_table)
GROUP BY source_table, distinct_rows
