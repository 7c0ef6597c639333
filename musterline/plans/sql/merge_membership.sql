-- What a merge of the latest sound extracts makes of each supporter.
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
stored AS (
    SELECT nonprofit_id, segment_id, supporter_id, bool_or(deleted IS NOT TRUE) AS live,
           min(created_at) AS since
    FROM segmented_supporter_read
    SEMI JOIN candidates USING (nonprofit_id, segment_id)
    GROUP BY ALL
)
SELECT nonprofit_id, segment_id, supporter_id,
       CASE WHEN wanted AND live THEN 'kept' WHEN wanted AND NOT live THEN 'revived'
            WHEN wanted THEN 'inserted' WHEN live THEN 'left' ELSE 'gone' END AS action,
       if(wanted AND live IS NOT TRUE, TIMESTAMPTZ '2024-02-01 00:00:00+00', since) AS created_at,
       wanted IS NULL AS deleted
FROM (SELECT DISTINCT *, TRUE AS wanted FROM candidates)
FULL JOIN stored USING (nonprofit_id, segment_id, supporter_id)
