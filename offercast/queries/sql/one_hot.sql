-- The batch's categories as indicators of the training vocabularies.
-- uses: filled_batch, vocabularies
SELECT
    panel_key, payment_flag, customer_type, batch, segment, subsegment,
    flatten([
        [(payment_flag = known)::INTEGER FOR known IN payment_flag_values],
        [(customer_type = known)::INTEGER FOR known IN customer_type_values],
        [(batch = known)::INTEGER FOR known IN batch_values],
        [(segment = known)::INTEGER FOR known IN segment_values],
        [(subsegment = known)::INTEGER FOR known IN subsegment_values]
    ]) AS indicators
FROM filled_batch, vocabularies
