-- Each candidate row with its two flags.
WITH members AS (
    SELECT DISTINCT nonprofit_id, segment_id, supporter_id
    FROM segmented_supporter_read
    WHERE deleted IS NOT TRUE
),
latest AS (
    SELECT *
    FROM filter_extracts
    QUALIFY run_date = max(run_date) OVER (PARTITION BY nonprofit_id, segment_id)
),
candidates AS (
    SELECT nonprofit_id, segment_id, supporter_id
    FROM latest
    QUALIFY bool_and(supporter_id IS NOT NULL) OVER (PARTITION BY nonprofit_id, segment_id)
),
first_builds AS (
    SELECT nonprofit_id, segments_id AS segment_id, TRUE AS first_build
    FROM supporter_segments
    WHERE status IN ('pending', 'pending_error')
)
SELECT nonprofit_id, segment_id, supporter_id, known IS NULL AS is_new_supporter,
       known IS NULL AND first_build IS NULL AS journey_triggered
FROM candidates
LEFT JOIN (SELECT *, TRUE AS known FROM members) USING (nonprofit_id, segment_id, supporter_id)
LEFT JOIN first_builds USING (nonprofit_id, segment_id)
