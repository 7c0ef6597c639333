-- The memberships of supporters whose last word was to opt out.
WITH members AS (
    SELECT DISTINCT nonprofit_id, segment_id, supporter_id
    FROM segmented_supporter_read
    WHERE deleted IS NOT TRUE
),
consent AS (
    SELECT nonprofit_id, supporter_id, kind, coalesce(occurred_at, received_at) AS said_at
    FROM supporter_activity
    WHERE kind IN ('opt_out', 'opt_in')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY nonprofit_id, supporter_id ORDER BY said_at DESC, kind = 'opt_out' DESC
    )
)
SELECT nonprofit_id, segment_id, supporter_id, said_at AS opted_out_at
FROM members
JOIN consent USING (nonprofit_id, supporter_id)
WHERE kind = 'opt_out'
