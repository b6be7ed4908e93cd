-- The training mean and deviation of every encoded column.
-- uses: training_cells
SELECT
    column_name,
    avg(cell) AS train_mean,
    CASE WHEN min(cell) < max(cell) THEN stddev_pop(cell) ELSE 0 END AS train_deviation
FROM training_cells
GROUP BY ALL
