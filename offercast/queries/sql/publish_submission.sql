-- The published ids and labels.
-- uses: publish_result
SELECT id, label FROM publish_result
