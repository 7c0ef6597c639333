-- Each segment's newest sound extract.
WITH sound AS (
    SELECT DISTINCT nonprofit_id, segment_id, run_date, supporter_id
    FROM filter_extracts
    QUALIFY bool_and(supporter_id IS NOT NULL) OVER (
        PARTITION BY nonprofit_id, segment_id, run_date
    )
),
winners AS (
    SELECT nonprofit_id, segment_id, max(run_date) AS run_date FROM sound GROUP BY ALL
)
SELECT nonprofit_id, segment_id, supporter_id, run_date, count(*) AS copies
FROM filter_extracts
JOIN winners USING (nonprofit_id, segment_id, run_date)
GROUP BY ALL
