-- Distinct and contactable members per segment, per tenant and in all.
WITH members AS (
    SELECT DISTINCT nonprofit_id, segment_id, supporter_id
    FROM segmented_supporter_read
    WHERE deleted IS NOT TRUE
)
SELECT CASE grouping(m.nonprofit_id, segment_id) WHEN 0 THEN 'segment' WHEN 1 THEN 'tenant'
            ELSE 'all' END AS level,
       m.nonprofit_id, segment_id, count(DISTINCT supporter_id) AS members,
       count(DISTINCT supporter_id) FILTER (opted_in AND erase_requested_at IS NULL) AS contactable,
       count(*) AS memberships
FROM members m
LEFT JOIN supporters USING (supporter_id)
GROUP BY ROLLUP (m.nonprofit_id, segment_id)
