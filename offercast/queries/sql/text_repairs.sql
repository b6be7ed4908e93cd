-- Every text of the sources, and what it becomes if its characters are the bytes of valid UTF-8.
SELECT original, coalesce(
    CASE WHEN regexp_full_match(original, '[\x00-\xFF]+') THEN try(decode(unhex(
        array_to_string([printf('%02x', unicode(letter)) FOR letter IN string_split(original, '')], '')
    ))) END,
    original
) AS repaired
FROM (
    SELECT unnest([customer_type, segment, subsegment, remarks]) AS original FROM customer_snapshots
    UNION
    SELECT payment_flag FROM payments
)
