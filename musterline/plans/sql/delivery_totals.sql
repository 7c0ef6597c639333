-- Batches and ids delivered and failed per tenant and operation.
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
successes AS (
    FROM service_replies WHERE status_code BETWEEN 200 AND 299
),
receipts AS (
    SELECT *, EXISTS (
        FROM successes s
        WHERE s.request_id = b.request_id AND s.batch_idx = b.batch_idx
          AND s.attempt BETWEEN 1 AND if(b.operation = 'journey', 1, 3)
    ) AS ok
    FROM batches b
)
SELECT nonprofit_id, operation,
       count(*) FILTER (ok) AS batches_delivered,
       sum(if(ok, batch_size, 0))::BIGINT AS ids_delivered,
       count(*) FILTER (NOT ok) AS batches_failed,
       sum(if(ok, 0, batch_size))::BIGINT AS ids_failed
FROM receipts
GROUP BY ALL
