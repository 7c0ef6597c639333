-- The distinct ids of each readable request, in order of first appearance.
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
)
SELECT request_id, nonprofit_id, segment_id, supporter_id, position
FROM named
