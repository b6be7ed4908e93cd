-- The ANOVA F of every varying column, with the seven best marked.
-- uses: training_cells
WITH
    centered AS (
        SELECT *,
            avg(cell) OVER (PARTITION BY column_name) AS mean,
            avg(cell) OVER (PARTITION BY column_name, label) AS label_mean
        FROM training_cells
    ),
    scored AS (
        SELECT
            column_name, position,
            CASE WHEN count(DISTINCT label) = 2 AND count(*) > 2 THEN
                sum((label_mean - mean) ^ 2) * (count(*) - 2) / nullif(sum((cell - label_mean) ^ 2), 0)
            END AS f_value
        FROM centered
        GROUP BY ALL
        HAVING min(cell) < max(cell)
    )
SELECT *, row_number() OVER (ORDER BY f_value DESC NULLS FIRST, position DESC) <= 7 AS selected
FROM scored
