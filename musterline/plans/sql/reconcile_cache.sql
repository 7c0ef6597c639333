-- The members that the cache lacks, and the non-members that it holds.
WITH members AS (
    SELECT DISTINCT nonprofit_id, segment_id, supporter_id
    FROM segmented_supporter_read
    WHERE deleted IS NOT TRUE
),
lists AS (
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
applied AS (
    SELECT *
    FROM batched
    SEMI JOIN successes USING (request_id, batch_idx)
    WHERE operation <> 'journey'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY nonprofit_id, segment_id, supporter_id
        ORDER BY requested_at DESC, request_id DESC
    )
),
cached AS (
    SELECT nonprofit_id, segment_id, supporter_id FROM applied WHERE operation = 'insert-segment'
)
SELECT *, 'insert-segment' AS operation FROM (FROM members EXCEPT FROM cached)
UNION ALL
SELECT *, 'remove-segment' FROM (FROM cached EXCEPT FROM members)
