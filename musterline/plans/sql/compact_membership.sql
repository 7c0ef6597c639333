-- Each member's first live row.
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY nonprofit_id, segment_id, supporter_id) AS all_rows
    FROM segmented_supporter_read
)
SELECT nonprofit_id, segment_id, supporter_id, created_at, created_by, FALSE AS deleted,
       all_rows - 1 AS rows_dropped
FROM counted
WHERE counted.deleted IS NOT TRUE
QUALIFY 1 = row_number() OVER (
    PARTITION BY nonprofit_id, segment_id, supporter_id
    ORDER BY created_at NULLS LAST, created_by NULLS LAST
)
