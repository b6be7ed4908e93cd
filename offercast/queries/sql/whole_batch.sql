-- The repaired scoring table as one group.
-- uses: repaired_scoring_table
SELECT *, 0 AS fill_group FROM repaired_scoring_table
