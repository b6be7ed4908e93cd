-- The AUC, from rank sums, with the Gini and KS of each saved model's probabilities.
-- uses: model_frame as model_input, all_models as models, model_scores
WITH
    rounded AS (SELECT model_id, label, round(probability, 13) AS step FROM model_scores),
    ranked AS (
        SELECT model_id, label,
            (rank() OVER upwards + count(*) OVER upwards) / 2 AS middle_rank,
            sum(label) OVER upwards / nullif(sum(label) OVER whole, 0) AS takers_so_far,
            sum(1 - label) OVER upwards / nullif(sum(1 - label) OVER whole, 0) AS others_so_far
        FROM rounded
        WINDOW whole AS (PARTITION BY model_id), upwards AS (PARTITION BY model_id ORDER BY step)
    )
SELECT
    model_id,
    count(*) AS row_count,
    (sum(label * middle_rank) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc,
    2 * auc - 1 AS gini,
    max(abs(takers_so_far - others_so_far)) AS ks
FROM ranked
GROUP BY model_id
