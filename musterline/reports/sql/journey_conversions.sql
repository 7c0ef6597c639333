-- Each segment's journeys and the gifts credited to them.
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
gifts AS (
    SELECT DISTINCT *
    FROM donations
    WHERE status = 'paid' AND amount_cents > 0 AND supporter_id IS NOT NULL
),
journeys AS (
    FROM named WHERE operation = 'journey'
),
credited AS (
    SELECT request_id, supporter_id, amount_cents
    FROM gifts
    JOIN journeys USING (nonprofit_id, supporter_id)
    WHERE requested_at <= donated_at AND donated_at < requested_at + INTERVAL 336 HOURS
    QUALIFY 1 = row_number() OVER (
        PARTITION BY donation_id ORDER BY requested_at DESC, request_id DESC
    )
),
earned AS (
    SELECT request_id, supporter_id, count(*) AS n, sum(amount_cents) AS cents
    FROM credited
    GROUP BY ALL
)
SELECT nonprofit_id, segment_id, count(*) AS journeys, count(n) AS converted,
       coalesce(sum(n), 0)::BIGINT AS gifts, coalesce(sum(cents), 0)::BIGINT AS total_cents
FROM journeys
LEFT JOIN earned USING (request_id, supporter_id)
GROUP BY ALL
