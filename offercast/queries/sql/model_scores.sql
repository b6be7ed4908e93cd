-- Each row of model_input, numbered, with the probability and prediction of each of the models.
WITH RECURSIVE
    numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM model_input),
    cells AS MATERIALIZED (
        SELECT row_no, feature, amount, NULL::VARCHAR AS word
        FROM numbered UNPIVOT (amount FOR feature IN (
            installment, paid, income, assets, expenses, net_worth, p_propensity, p_early_alert, p_self_cure
        ))
        UNION ALL
        SELECT row_no, feature, NULL, word
        FROM numbered UNPIVOT (word FOR feature IN (payment_flag, customer_type, batch, segment, subsegment))
    ),
    model_terms AS (SELECT model_id, unnest(terms, recursive := true) FROM models),
    model_nodes AS MATERIALIZED (SELECT model_id, unnest(nodes, recursive := true) FROM models),
    visits AS (
        SELECT row_no, model_id, tree, node FROM numbered, model_nodes WHERE node = 1
        UNION ALL
        SELECT row_no, model_id, tree,
            2 * node + (coalesce(amount, (word = category)::INTEGER) > threshold)::INTEGER
        FROM visits JOIN model_nodes USING (model_id, tree, node) JOIN cells USING (row_no, feature)
    ),
    summands AS (
        SELECT row_no, model_id, 0 AS tree,
            weight * (coalesce(amount, (word = category)::INTEGER) - center) / spread AS part
        FROM model_terms JOIN cells USING (feature)
        UNION ALL
        SELECT row_no, model_id, tree, leaf_value
        FROM visits JOIN model_nodes USING (model_id, tree, node)
        WHERE feature IS NULL
    ),
    -- A fixed order of adding gives equal rows equal probabilities, to the last digit.
    totals AS (
        SELECT row_no, model_id, list_sum(list(part ORDER BY tree, part)) AS total, total / count(*) AS mean
        FROM summands
        GROUP BY row_no, model_id
    )
SELECT
    numbered.*, model_id, model_family,
    CASE WHEN model_family IN ('tree', 'forest') THEN mean
        ELSE 1 / (1 + exp(-(intercept + coalesce(total, 0)))) END AS probability,
    (probability > 0.5)::INTEGER AS prediction
FROM numbered CROSS JOIN models LEFT JOIN totals USING (row_no, model_id)
