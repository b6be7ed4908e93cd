-- Every encoded column, with the place of its feature among the numeric or the categorical ones.
-- uses: model_frame
SELECT row_number() OVER (ORDER BY category IS NOT NULL, place, category)::INTEGER AS position,
    place, category, concat_ws('=', feature, category) AS column_name
FROM (
    SELECT unnest(range(1, 10)) AS place, NULL::VARCHAR AS category, unnest([
        'installment', 'paid', 'income', 'assets', 'expenses', 'net_worth',
        'p_propensity', 'p_early_alert', 'p_self_cure'
    ]) AS feature
    FROM model_frame
    UNION
    SELECT unnest(range(1, 6)), unnest([payment_flag, customer_type, batch, segment, subsegment]),
        unnest(['payment_flag', 'customer_type', 'batch', 'segment', 'subsegment'])
    FROM model_frame
)
