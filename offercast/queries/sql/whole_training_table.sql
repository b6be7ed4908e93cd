-- The repaired training table as one group.
-- uses: repaired_training_table
SELECT *, 0 AS fill_group FROM repaired_training_table
