-- The variance of every encoded column, overall and by segment.
-- uses: training_cells
SELECT
    segment, column_name,
    CASE WHEN min(cell) < max(cell) THEN var_pop(cell) ELSE 0 END AS variance,
    min(cell) < max(cell) AS kept
FROM training_cells
GROUP BY GROUPING SETS ((column_name), (column_name, segment))
