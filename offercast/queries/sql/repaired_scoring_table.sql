-- The scoring table with the batch as text and the categories repaired.
-- uses: scoring_table, text_repairs
SELECT * REPLACE (
    coalesce((SELECT repaired FROM text_repairs WHERE original = t.payment_flag), t.payment_flag) AS payment_flag,
    coalesce((SELECT repaired FROM text_repairs WHERE original = t.customer_type), t.customer_type) AS customer_type,
    batch::VARCHAR AS batch,
    coalesce((SELECT repaired FROM text_repairs WHERE original = t.segment), t.segment) AS segment,
    coalesce((SELECT repaired FROM text_repairs WHERE original = t.subsegment), t.subsegment) AS subsegment
)
FROM scoring_table AS t
