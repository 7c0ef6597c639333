-- The primary table after the latest sound extracts are published.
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
SELECT *
FROM segmented_supporter
ANTI JOIN cleared USING (nonprofit_id, segment_id)
ANTI JOIN candidates USING (nonprofit_id, segment_id)
UNION ALL
SELECT segment_id, nonprofit_id, supporter_id,
       TIMESTAMPTZ '2024-02-01 00:00:00+00', 'segment_refresh', FALSE
FROM candidates
ANTI JOIN cleared USING (nonprofit_id, segment_id)
