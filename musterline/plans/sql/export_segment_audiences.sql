-- Each segment's contactable members.
WITH members AS (
    SELECT DISTINCT nonprofit_id, segment_id, supporter_id
    FROM segmented_supporter_read
    WHERE deleted IS NOT TRUE
)
SELECT nonprofit_id, segment_id, supporter_id,
       translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS email,
       coalesce(full_name, '') AS full_name
FROM members
JOIN supporters USING (nonprofit_id, supporter_id)
WHERE opted_in AND erase_requested_at IS NULL AND trim(supporters.email, ' ') <> ''
