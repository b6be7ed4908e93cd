-- The model frame once as it is, and once for each source with fill values in place of its features.
-- uses: model_frame, whole_training_table as fill_source, fill_values
SELECT
    frame_row, missing_source,
    if(missing_source = 'payments', fills.installment, t.installment) AS installment,
    if(missing_source = 'payments', fills.paid, t.paid) AS paid,
    if(missing_source = 'payments', fills.payment_flag, t.payment_flag) AS payment_flag,
    if(missing_source = 'customer_snapshots', fills.customer_type, t.customer_type) AS customer_type,
    if(missing_source = 'customer_snapshots', fills.income, t.income) AS income,
    if(missing_source = 'customer_snapshots', fills.assets, t.assets) AS assets,
    if(missing_source = 'customer_snapshots', fills.segment, t.segment) AS segment,
    if(missing_source = 'customer_snapshots', fills.subsegment, t.subsegment) AS subsegment,
    if(missing_source = 'customer_snapshots', fills.expenses, t.expenses) AS expenses,
    if(missing_source = 'customer_snapshots', fills.net_worth, t.net_worth) AS net_worth,
    if(missing_source = 'obligation_scores', fills.batch, t.batch) AS batch,
    if(missing_source = 'obligation_scores', fills.p_propensity, t.p_propensity) AS p_propensity,
    if(missing_source = 'obligation_scores', fills.p_early_alert, t.p_early_alert) AS p_early_alert,
    if(missing_source = 'obligation_scores', fills.p_self_cure, t.p_self_cure) AS p_self_cure,
    label
FROM (SELECT row_number() OVER () AS frame_row, * FROM model_frame) AS t, fill_values AS fills,
    (VALUES (NULL), ('payments'), ('customer_snapshots'), ('obligation_scores')) AS cases (missing_source)
