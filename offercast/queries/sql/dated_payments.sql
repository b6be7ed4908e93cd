-- Payments with their month, their key and only finite amounts.
SELECT
    CASE WHEN cutoff >= 100000 THEN
        try_cast(left(cutoff::VARCHAR, 4) || '-' || substr(cutoff::VARCHAR, 5, 2) || '-01' AS DATE) END AS data_month,
    customer_id || '#' || obligation_id || '#' || data_month AS panel_key,
    CASE WHEN isfinite(installment) THEN installment END AS installment,
    CASE WHEN isfinite(paid) THEN paid END AS paid,
    * EXCLUDE (customer_id, obligation_id, cutoff, installment, paid)
FROM payments
