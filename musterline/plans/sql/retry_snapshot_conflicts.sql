-- How each segment's last attempt ended.
WITH latest AS (
    SELECT *
    FROM filter_extracts
    QUALIFY run_date = max(run_date) OVER (PARTITION BY nonprofit_id, segment_id)
),
segments AS (
    SELECT l.nonprofit_id, segment_id, status, count(*) AS extract_rows,
           bool_or(supporter_id IS NULL) AS has_null
    FROM latest l
    JOIN supporter_segments d ON d.nonprofit_id = l.nonprofit_id AND d.segments_id = l.segment_id
    GROUP BY ALL
),
last_attempts AS (
    SELECT *, raised IS NOT NULL OR has_null AS failed
    FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM segments)
    LEFT JOIN (SELECT *, TRUE AS raised FROM warehouse_errors)
        USING (nonprofit_id, segment_id, attempt)
    WHERE attempt = 3
       OR contains(error_text, 'statement failed to acquire a valid snapshot') IS NOT TRUE
    QUALIFY attempt = min(attempt) OVER (PARTITION BY nonprofit_id, segment_id)
),
stored AS (
    SELECT nonprofit_id, segment_id, count(*) AS old_rows
    FROM segmented_supporter_read
    GROUP BY ALL
)
SELECT nonprofit_id, segment_id, attempt AS attempts, 30 * (attempt - 1) AS wait_seconds,
       CASE WHEN NOT failed THEN 'updated' WHEN status = 'pending' THEN 'pending_error'
            ELSE 'error' END AS status,
       CASE WHEN raised THEN error_text WHEN has_null THEN 'null supporter_id' END AS error_details,
       if(failed, coalesce(old_rows, 0), extract_rows) AS member_rows
FROM last_attempts
LEFT JOIN stored USING (nonprofit_id, segment_id)
