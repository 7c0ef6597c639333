-- The unbroken spells of each supporter in each segment.
WITH sound AS (
    SELECT DISTINCT nonprofit_id, segment_id, run_date, supporter_id
    FROM filter_extracts
    QUALIFY bool_and(supporter_id IS NOT NULL) OVER (
        PARTITION BY nonprofit_id, segment_id, run_date
    )
),
calendar AS (
    SELECT *, row_number() OVER w AS step, lag(run_date) OVER w AS before,
           lead(run_date) OVER w AS after
    FROM (SELECT DISTINCT nonprofit_id, segment_id, run_date FROM sound)
    WINDOW w AS (PARTITION BY nonprofit_id, segment_id ORDER BY run_date)
),
islands AS (
    SELECT *, step - row_number() OVER (
        PARTITION BY nonprofit_id, segment_id, supporter_id ORDER BY step
    ) AS island
    FROM sound
    JOIN calendar USING (nonprofit_id, segment_id, run_date)
)
SELECT nonprofit_id, segment_id, supporter_id, min(run_date) AS valid_from,
       last(after ORDER BY step) AS valid_to, count(*)::INT AS extract_count
FROM islands
GROUP BY nonprofit_id, segment_id, supporter_id, island
