-- One ascending id list per feed and segment.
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
),
added AS (
    FROM candidates EXCEPT FROM members
),
removed AS (
    FROM members SEMI JOIN candidates USING (nonprofit_id, segment_id) EXCEPT FROM candidates
),
feeds AS (
    SELECT 'added' AS feed, * FROM added
    UNION ALL
    SELECT 'removed', * FROM removed
    UNION ALL
    SELECT 'journey', * FROM added ANTI JOIN first_builds USING (nonprofit_id, segment_id)
)
SELECT feed, nonprofit_id, segment_id, list(supporter_id ORDER BY supporter_id) AS supporter_ids,
       count(*) AS id_count,
       row_number() OVER (PARTITION BY feed ORDER BY nonprofit_id, segment_id)::INT AS position
FROM feeds
GROUP BY feed, nonprofit_id, segment_id
