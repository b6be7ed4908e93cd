-- Every cell, zeros included, of the unscaled training matrix.
-- uses: model_frame, encoded_columns
SELECT
    label, segment, column_name, position,
    CASE WHEN category IS NULL
        THEN [installment, paid, income, assets, expenses, net_worth, p_propensity, p_early_alert, p_self_cure][place]
        ELSE ([payment_flag, customer_type, batch, segment, subsegment][place] = category)::INTEGER
    END AS cell
FROM model_frame, encoded_columns
