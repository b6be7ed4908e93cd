-- The scoring spine with its payments of the month before.
-- uses: dated_score_spine, dated_payments
SELECT spine.*, data_month AS payment_month, installment, paid, payment_flag
FROM dated_score_spine AS spine
LEFT JOIN dated_payments USING (panel_key)
