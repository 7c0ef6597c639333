-- How many of each cohort are in each later extract.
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
cohorts AS (
    SELECT nonprofit_id, segment_id, supporter_id, min(run_date) AS cohort_date
    FROM sound
    GROUP BY ALL
)
SELECT nonprofit_id, segment_id, cohort_date, run_date, count(*) AS cohort_size,
       count(present) AS retained, count(present) / count(*) AS share
FROM cohorts
JOIN calendar USING (nonprofit_id, segment_id)
LEFT JOIN (SELECT *, TRUE AS present FROM sound)
    USING (nonprofit_id, segment_id, run_date, supporter_id)
WHERE run_date >= cohort_date
GROUP BY ALL
