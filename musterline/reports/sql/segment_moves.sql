-- The supporters who left one segment and entered another on one date.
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
entries AS (
    SELECT nonprofit_id, supporter_id, run_date, segment_id AS to_segment_id
    FROM sound s
    JOIN calendar c USING (nonprofit_id, segment_id, run_date)
    WHERE before IS NOT NULL AND NOT EXISTS (
        FROM sound o
        WHERE o.nonprofit_id = s.nonprofit_id AND o.segment_id = s.segment_id
          AND o.supporter_id = s.supporter_id AND o.run_date = c.before
    )
),
exits AS (
    SELECT nonprofit_id, supporter_id, after AS run_date, segment_id AS from_segment_id
    FROM sound s
    JOIN calendar c USING (nonprofit_id, segment_id, run_date)
    WHERE after IS NOT NULL AND NOT EXISTS (
        FROM sound o
        WHERE o.nonprofit_id = s.nonprofit_id AND o.segment_id = s.segment_id
          AND o.supporter_id = s.supporter_id AND o.run_date = c.after
    )
)
SELECT nonprofit_id, run_date, from_segment_id, to_segment_id, count(*) AS movers
FROM exits
JOIN entries USING (nonprofit_id, supporter_id, run_date)
GROUP BY ALL
