-- The control table once all tenants without a failed journey are stopped.
WITH lists AS (
    SELECT DISTINCT
        request_id, nonprofit_id, segment_id, requested_at,
        lower(regexp_replace(operation, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS operation,
        TRY_CAST(regexp_extract_all(supporter_ids, '-?\d+') AS BIGINT[]) AS ids
    FROM change_requests
    WHERE regexp_full_match(
        regexp_replace(supporter_ids, '[ \t\r\n]*([\[\],])[ \t\r\n]*', '\1', 'g'),
        '\[-?(0|[1-9]\d*)(,-?(0|[1-9]\d*))*\]'
    )
),
named AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY first_seen)::INT AS position
    FROM (
        SELECT * EXCLUDE (seen), min(seen) AS first_seen
        FROM (
            SELECT * EXCLUDE (ids), unnest(ids) AS supporter_id, generate_subscripts(ids, 1) AS seen
            FROM lists
            WHERE list_count(ids) = len(ids)
        )
        GROUP BY ALL
    )
),
batched AS (
    SELECT *, ((position - 1) // if(operation = 'journey', 8000, 5000) + 1)::INT AS batch_idx
    FROM named
    WHERE operation IN ('insert-segment', 'remove-segment', 'journey')
),
successes AS (
    FROM service_replies WHERE status_code BETWEEN 200 AND 299
),
failures AS (
    SELECT nonprofit_id, min(segment_id) AS failed_segment_id
    FROM batched
    ANTI JOIN (FROM successes WHERE attempt = 1) USING (request_id, batch_idx)
    WHERE operation = 'journey'
    GROUP BY ALL
)
SELECT nonprofit_id, if(failed_segment_id IS NULL, 'stopped', status) AS status,
       if(failed_segment_id IS NULL, TIMESTAMPTZ '2024-02-01 00:00:00+00', last_running_at)
           AS last_running_at,
       failed_segment_id IS NOT NULL AS aborted, failed_segment_id
FROM nonprofit_control_segment
LEFT JOIN failures USING (nonprofit_id)
