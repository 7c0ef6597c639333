-- The members who belong to another tenant or to none.
WITH members AS (
    SELECT DISTINCT nonprofit_id, segment_id, supporter_id
    FROM segmented_supporter_read
    WHERE deleted IS NOT TRUE
)
SELECT m.*, if(s.supporter_id IS NULL, 'unknown', 'foreign') AS problem, s.nonprofit_id AS owner_id
FROM members m
LEFT JOIN supporters s ON s.supporter_id = m.supporter_id
WHERE s.nonprofit_id IS DISTINCT FROM m.nonprofit_id
