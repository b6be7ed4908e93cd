-- The scoring table with its gaps filled from the batch itself.
-- uses: whole_batch as fill_source, whole_batch as fill_target, filled_rows
SELECT * FROM filled_rows
