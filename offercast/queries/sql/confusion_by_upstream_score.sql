-- The confusion counts of each supplied probability, by month.
-- uses: dated_train_spine, dated_scores
SELECT
    score_name, period,
    count(*) AS row_count,
    count(*) FILTER (label = 1 AND prediction = 1) AS true_positives,
    count(*) FILTER (label = 0 AND prediction = 1) AS false_positives,
    count(*) FILTER (label = 1 AND prediction = 0) AS false_negatives,
    count(*) FILTER (label = 0 AND prediction = 0) AS true_negatives
FROM (
    SELECT score_name, period, label, (chance > 0.5)::INTEGER AS prediction
    FROM (FROM dated_train_spine JOIN dated_scores USING (panel_key))
    UNPIVOT (chance FOR score_name IN (p_propensity, p_early_alert, p_self_cure))
    WHERE label IN (0, 1) AND chance BETWEEN 0 AND 1
)
GROUP BY ALL
