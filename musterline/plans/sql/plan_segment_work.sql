-- The eligible segments with their mode and order.
WITH definitions AS (
    SELECT *, list IS NULL OR regexp_replace(list, '[ \t\r\n]', '', 'g') = '[]' AS is_empty
    FROM supporter_segments
)
SELECT nonprofit_id, segments_id AS segment_id, segment_name, status AS prior_status,
       if(is_empty, 'clear', 'refresh') AS mode,
       row_number() OVER (
           PARTITION BY nonprofit_id ORDER BY updated_at DESC NULLS LAST, segments_id
       )::INT AS position
FROM definitions
WHERE deleted IS NOT TRUE
  AND segment_added_by IS DISTINCT FROM 'superAdmin'
  AND status IN ('pending', 'pending_error', 'error', 'updated')
  AND (filter_generated_sql IS NOT NULL OR is_empty)
