-- Payments with missing amounts replaced by the median.
SELECT
    customer_id, obligation_id, cutoff,
    coalesce(due, median(due) OVER ()) AS installment,
    coalesce(received, median(received) OVER ()) AS paid,
    (due IS NULL)::INTEGER + (received IS NULL)::INTEGER AS missing_cells
FROM (
    SELECT *,
        CASE WHEN isfinite(installment) THEN installment END AS due,
        CASE WHEN isfinite(paid) THEN paid END AS received
    FROM payments
)
