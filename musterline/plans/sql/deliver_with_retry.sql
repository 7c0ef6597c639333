-- The receipt of each cache batch, given the logged replies.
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
batches AS (
    SELECT request_id, nonprofit_id, segment_id, operation, batch_idx,
           count(*)::INT AS batch_size, list(supporter_id ORDER BY position) AS ids
    FROM batched
    GROUP BY ALL
),
answers AS (
    SELECT *, coalesce(status_code BETWEEN 200 AND 299, FALSE) AS ok
    FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM batches WHERE operation <> 'journey')
    LEFT JOIN (SELECT DISTINCT * FROM service_replies) USING (request_id, batch_idx, attempt)
)
SELECT request_id, batch_idx, batch_size, attempt AS attempts, ok,
       [0, 30, 90][attempt] AS wait_seconds, status_code,
       CASE WHEN ok THEN NULL WHEN status_code IS NULL THEN 'timeout'
            ELSE 'HTTP ' || status_code || ' body=' || left(coalesce(body, ''), 500) END AS error
FROM answers
WHERE ok OR attempt = 3
QUALIFY attempt = min(attempt) OVER (PARTITION BY request_id, batch_idx)
