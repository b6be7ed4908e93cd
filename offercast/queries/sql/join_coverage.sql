-- What each month of the spines lacks, and how many feature rows it gives.
-- uses: training_table, scoring_table
WITH
    matches AS (
        SELECT spine, period,
            EXISTS (FROM dated_payments WHERE panel_key = s.panel_key) AS has_payment,
            EXISTS (FROM customer_snapshots WHERE customer_id = s.customer_id) AS has_customer,
            EXISTS (FROM dated_scores WHERE panel_key = s.panel_key) AS has_score
        FROM (
            SELECT 'train_spine' AS spine, * FROM dated_train_spine
            UNION ALL BY NAME
            SELECT 'score_spine' AS spine, * FROM dated_score_spine
        ) AS s
    ),
    features AS (
        SELECT 'train_spine' AS spine, period FROM training_table
        UNION ALL
        SELECT 'score_spine', period FROM scoring_table
    )
SELECT
    spine, period,
    count(*) AS spine_rows,
    count(*) FILTER (NOT has_payment) AS without_payment,
    count(*) FILTER (NOT has_customer) AS without_customer,
    count(*) FILTER (NOT has_score) AS without_score,
    count(*) FILTER (has_payment AND has_customer AND has_score) AS fully_matched,
    (SELECT count(*) FROM features WHERE spine = m.spine AND period IS NOT DISTINCT FROM m.period) AS feature_rows
FROM matches AS m
GROUP BY spine, period
