-- The obligation months that are reported more than once.
-- uses: dated_payments, dated_scores
SELECT *
FROM (
    SELECT 'payments' AS source_table, panel_key, count(*) AS row_count,
        count(DISTINCT (installment, paid, payment_flag)) AS versions
    FROM dated_payments
    GROUP BY panel_key
    UNION ALL
    SELECT 'obligation_scores', panel_key, count(*), count(DISTINCT (batch, p_propensity, p_early_alert, p_self_cure))
    FROM dated_scores
    GROUP BY panel_key
)
WHERE panel_key IS NOT NULL AND row_count > 1
