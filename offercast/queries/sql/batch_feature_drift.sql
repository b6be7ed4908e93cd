-- How far the batch's mean of each encoded column lies from the training mean.
-- uses: column_statistics, batch_cells
SELECT *, (batch_mean - train_mean) / nullif(train_deviation, 0) AS mean_shift
FROM column_statistics
LEFT JOIN (SELECT column_name, avg(cell) AS batch_mean FROM batch_cells GROUP BY ALL) USING (column_name)
