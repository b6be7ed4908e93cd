-- Every cell, zeros included, of the unscaled matrix of the batch.
-- uses: filled_batch, encoded_columns
SELECT
    column_name,
    CASE WHEN category IS NULL
        THEN [installment, paid, income, assets, expenses, net_worth, p_propensity, p_early_alert, p_self_cure][place]
        ELSE ([payment_flag, customer_type, batch, segment, subsegment][place] = category)::INTEGER
    END AS cell
FROM filled_batch, encoded_columns
