-- The training spine with its payments of the month before.
-- uses: dated_train_spine, dated_payments
SELECT spine.*, data_month AS payment_month, installment, paid, payment_flag
FROM dated_train_spine AS spine
JOIN dated_payments USING (panel_key)
