-- Each supporter's journeys, of which one in 168 hours is allowed.
WITH RECURSIVE lists AS (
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
journeys AS (
    SELECT *, epoch_us(requested_at) AS micros, row_number() OVER (
        PARTITION BY nonprofit_id, supporter_id ORDER BY requested_at, request_id
    ) AS n
    FROM named
    WHERE operation = 'journey'
),
walk AS (
    SELECT nonprofit_id, supporter_id, n, request_id AS allowed_id, micros AS allowed_at
    FROM journeys
    WHERE n = 1
    UNION ALL
    SELECT j.nonprofit_id, j.supporter_id, j.n,
           if(micros - allowed_at >= 168 * 3600000000, request_id, allowed_id),
           if(micros - allowed_at >= 168 * 3600000000, micros, allowed_at)
    FROM walk w
    JOIN journeys j
        ON j.nonprofit_id = w.nonprofit_id AND j.supporter_id = w.supporter_id AND j.n = w.n + 1
)
SELECT request_id, nonprofit_id, segment_id, supporter_id, allowed_id = request_id AS allowed,
       nullif(allowed_id, request_id) AS blocked_by
FROM journeys
JOIN walk USING (nonprofit_id, supporter_id, n)
