-- The training matrix: scaled numbers, then indicators.
-- uses: scaled_frame, vocabularies
SELECT
    panel_key, label,
    flatten([
        [installment, paid, income, assets, expenses, net_worth, p_propensity, p_early_alert, p_self_cure],
        [(payment_flag = known)::INTEGER FOR known IN payment_flag_values],
        [(customer_type = known)::INTEGER FOR known IN customer_type_values],
        [(batch = known)::INTEGER FOR known IN batch_values],
        [(segment = known)::INTEGER FOR known IN segment_values],
        [(subsegment = known)::INTEGER FOR known IN subsegment_values]
    ]) AS features
FROM scaled_frame, vocabularies
