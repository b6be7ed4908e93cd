-- Every month of the training spine, filled from its own rows and scored by the model in service.
-- uses: dated_train_spine as dated_score_spine, monthly_batches as fill_source, monthly_batches as fill_target
-- uses: filled_rows as model_input, incumbent as models, model_scores
SELECT
    panel_key, customer_id, origin_obligation_id, obligation_id, period,
    CASE WHEN complete THEN prediction END AS prediction,
    CASE WHEN complete THEN probability END AS probability
FROM (
    SELECT *,
        list_count([
            installment, paid, income, assets, expenses, net_worth, p_propensity, p_early_alert, p_self_cure
        ]) = 9
        AND list_count([payment_flag, customer_type, batch, segment, subsegment]) = 5 AS complete
    FROM model_scores
)
