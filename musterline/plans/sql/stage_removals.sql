-- The baseline rows that clearing or refreshing removes.
WITH latest AS (
    SELECT *
    FROM filter_extracts
    QUALIFY run_date = max(run_date) OVER (PARTITION BY nonprofit_id, segment_id)
),
candidates AS (
    SELECT nonprofit_id, segment_id, supporter_id
    FROM latest
    QUALIFY bool_and(supporter_id IS NOT NULL) OVER (PARTITION BY nonprofit_id, segment_id)
),
cleared AS (
    SELECT nonprofit_id, segments_id AS segment_id
    FROM supporter_segments
    WHERE list IS NULL OR regexp_replace(list, '[ \t\r\n]', '', 'g') = '[]'
)
SELECT nonprofit_id, segment_id, supporter_id, 'clear' AS mode
FROM segmented_supporter_read
SEMI JOIN cleared USING (nonprofit_id, segment_id)
UNION ALL
SELECT nonprofit_id, segment_id, supporter_id, 'refresh'
FROM segmented_supporter_read
ANTI JOIN cleared USING (nonprofit_id, segment_id)
SEMI JOIN candidates sound USING (nonprofit_id, segment_id)
ANTI JOIN candidates USING (nonprofit_id, segment_id, supporter_id)
WHERE deleted IS NOT TRUE
