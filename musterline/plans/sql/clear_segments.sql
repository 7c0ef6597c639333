-- Every baseline row of the eligible segments without rules.
WITH cleared AS (
    SELECT nonprofit_id, segments_id AS segment_id
    FROM supporter_segments
    WHERE list IS NULL OR regexp_replace(list, '[ \t\r\n]', '', 'g') = '[]'
),
runnable AS (
    SELECT nonprofit_id, segments_id AS segment_id
    FROM supporter_segments
    WHERE deleted IS NOT TRUE
      AND segment_added_by IS DISTINCT FROM 'superAdmin'
      AND status IN ('pending', 'pending_error', 'error', 'updated')
)
SELECT nonprofit_id, segment_id, supporter_id
FROM segmented_supporter_read
JOIN cleared USING (nonprofit_id, segment_id)
JOIN runnable USING (nonprofit_id, segment_id)
