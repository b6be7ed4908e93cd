-- The repaired scoring table with one group per month.
-- uses: repaired_scoring_table
SELECT *, period AS fill_group FROM repaired_scoring_table WHERE period IS NOT NULL
