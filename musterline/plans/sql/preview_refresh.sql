-- What its latest extract would do to each segment.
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
counted AS (
    SELECT s.*,
           (SELECT count(*) FROM members x
            WHERE x.nonprofit_id = s.nonprofit_id AND x.segment_id = s.segment_id) AS members_before,
           (SELECT count(*) FROM added x
            WHERE x.nonprofit_id = s.nonprofit_id AND x.segment_id = s.segment_id) AS added_ids,
           (SELECT count(*) FROM removed x
            WHERE x.nonprofit_id = s.nonprofit_id AND x.segment_id = s.segment_id) AS removed_ids
    FROM (
        SELECT nonprofit_id, segment_id, run_date, bool_or(supporter_id IS NULL) AS failed
        FROM latest
        GROUP BY ALL
    ) s
)
SELECT counted.*, if(first_build, 0, added_ids) AS journey_ids,
       members_before + added_ids - removed_ids AS members_after
FROM counted
LEFT JOIN first_builds USING (nonprofit_id, segment_id)
