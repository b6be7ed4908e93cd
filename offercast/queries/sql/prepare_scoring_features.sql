-- The batch in the selected columns, with the training scaling.
-- uses: filled_batch, anova_top_k, column_statistics
SELECT panel_key, [
    CASE WHEN c.category IS NULL
        THEN ([
            installment, paid, income, assets, expenses, net_worth, p_propensity, p_early_alert, p_self_cure
        ][c.place] - c.train_mean) / c.train_deviation
        ELSE ([payment_flag, customer_type, batch, segment, subsegment][c.place] = c.category)::INTEGER
    END
    FOR c IN chosen
] AS features
FROM filled_batch, (
    SELECT coalesce(list(struct_pack(place, category, train_mean, train_deviation) ORDER BY position), []) AS chosen
    FROM anova_top_k JOIN encoded_columns USING (column_name, position) JOIN column_statistics USING (column_name)
    WHERE selected
)
