-- The sorted categories of the model frame.
-- uses: model_frame
SELECT
    coalesce(list_sort(list(DISTINCT payment_flag)), []) AS payment_flag_values,
    coalesce(list_sort(list(DISTINCT customer_type)), []) AS customer_type_values,
    coalesce(list_sort(list(DISTINCT batch)), []) AS batch_values,
    coalesce(list_sort(list(DISTINCT segment)), []) AS segment_values,
    coalesce(list_sort(list(DISTINCT subsegment)), []) AS subsegment_values
FROM model_frame
