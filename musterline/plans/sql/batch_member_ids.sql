-- Each segment's members in ascending batches of 25.
WITH members AS (
    SELECT DISTINCT nonprofit_id, segment_id, supporter_id
    FROM segmented_supporter_read
    WHERE deleted IS NOT TRUE
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY nonprofit_id, segment_id ORDER BY supporter_id) AS n
    FROM members
)
SELECT nonprofit_id, segment_id, ((n - 1) // 25 + 1)::INT AS batch_idx, count(*)::INT AS batch_size,
       list(supporter_id ORDER BY supporter_id) AS supporter_ids
FROM numbered
GROUP BY ALL
