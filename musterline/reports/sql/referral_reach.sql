-- The non-members below a segment's members. A walk ends at a member, so none can loop.
WITH RECURSIVE members AS (
    SELECT DISTINCT nonprofit_id, segment_id, supporter_id
    FROM segmented_supporter_read
    WHERE deleted IS NOT TRUE
),
reached AS (
    SELECT *, 0 AS hops FROM members
    UNION ALL
    SELECT r.nonprofit_id, r.segment_id, s.supporter_id, hops + 1
    FROM reached r
    JOIN supporters s ON s.nonprofit_id = r.nonprofit_id AND s.referred_by = r.supporter_id
    ANTI JOIN members m
        ON m.nonprofit_id = r.nonprofit_id AND m.segment_id = r.segment_id
        AND m.supporter_id = s.supporter_id
)
SELECT *
FROM reached
WHERE hops > 0
