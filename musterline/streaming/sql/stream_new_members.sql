-- The candidates of any date who are not members.
WITH members AS (
    SELECT DISTINCT nonprofit_id, segment_id, supporter_id
    FROM segmented_supporter_read
    WHERE deleted IS NOT TRUE
),
first_builds AS (
    SELECT nonprofit_id, segments_id AS segment_id, TRUE AS first_build
    FROM supporter_segments
    WHERE status IN ('pending', 'pending_error')
)
SELECT DISTINCT nonprofit_id, segment_id, supporter_id, first_build IS NULL AS journey_triggered
FROM filter_extracts
ANTI JOIN members USING (nonprofit_id, segment_id, supporter_id)
LEFT JOIN first_builds USING (nonprofit_id, segment_id)
WHERE supporter_id IS NOT NULL
