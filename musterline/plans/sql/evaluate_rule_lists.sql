-- The supporters for whom every rule of a valid list holds.
WITH elements AS (
    SELECT nonprofit_id, segments_id AS segment_id,
           unnest(json_extract(if(json_valid(list), list, 'null'), '$[*]')) AS rule
    FROM supporter_segments
),
typed AS (
    SELECT nonprofit_id, segment_id, rule ->> 'kind' AS kind,
           CASE WHEN json_type(rule, '$.negate') = 'BOOLEAN'
                THEN (rule ->> 'negate') = 'true' END AS negate,
           CASE WHEN json_structure(rule -> 'values') IN ('["VARCHAR"]', '["NULL"]')
                THEN rule ->> '$.values[*]' END AS choices,
           CASE WHEN regexp_full_match(rule ->> 'since', '\d{4}-\d\d-\d\d')
                THEN TRY_CAST((rule ->> 'since') || ' 00:00:00+00' AS TIMESTAMPTZ) END AS since,
           CASE WHEN json_type(rule, '$.least') LIKE '%BIGINT'
                THEN TRY_CAST(rule ->> 'least' AS BIGINT) END AS at_least,
           CASE WHEN json_type(rule, '$.cents') LIKE '%BIGINT'
                THEN TRY_CAST(rule ->> 'cents' AS BIGINT) END AS cents
    FROM elements
),
rules AS (
    SELECT *
    FROM typed
    QUALIFY bool_and(negate IS NOT NULL AND CASE
        WHEN kind IN ('area', 'source', 'tag') THEN choices IS NOT NULL
        WHEN kind = 'opted_in' THEN TRUE
        WHEN kind = 'gave' THEN since IS NOT NULL AND at_least IS NOT NULL AND cents IS NOT NULL
        WHEN kind = 'acted' THEN since IS NOT NULL AND at_least IS NOT NULL AND choices IS NOT NULL
        ELSE FALSE
    END) OVER (PARTITION BY nonprofit_id, segment_id)
),
verdicts AS (
    SELECT r.nonprofit_id, segment_id, supporter_id, negate <> coalesce(CASE r.kind
        WHEN 'area' THEN list_contains(choices, area)
        WHEN 'source' THEN list_contains(choices, source)
        WHEN 'tag' THEN list_has_any(choices, tags)
        WHEN 'opted_in' THEN opted_in
        WHEN 'gave' THEN at_least <= (
            SELECT count(DISTINCT donation_id)
            FROM donations d
            WHERE d.nonprofit_id = s.nonprofit_id AND d.supporter_id = s.supporter_id
              AND d.status = 'paid' AND d.amount_cents >= r.cents AND d.donated_at >= r.since
        )
        WHEN 'acted' THEN at_least <= (
            SELECT count(DISTINCT activity_id)
            FROM supporter_activity a
            WHERE a.nonprofit_id = s.nonprofit_id AND a.supporter_id = s.supporter_id
              AND list_contains(r.choices, a.kind) AND a.occurred_at >= r.since
        )
    END, FALSE) AS holds
    FROM rules r
    JOIN supporters s ON s.nonprofit_id = r.nonprofit_id
)
SELECT nonprofit_id, segment_id, supporter_id
FROM verdicts
GROUP BY ALL
HAVING bool_and(holds)
