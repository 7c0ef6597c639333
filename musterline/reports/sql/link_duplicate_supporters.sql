-- The lowest id that each supporter reaches through shared emails and phones.
WITH RECURSIVE contacts AS (
    SELECT nonprofit_id, supporter_id, 'email' AS channel,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS address
    FROM supporters
    UNION ALL
    SELECT nonprofit_id, supporter_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g')
    FROM supporters
),
links AS (
    SELECT a.supporter_id, b.supporter_id AS other
    FROM contacts a
    JOIN contacts b USING (nonprofit_id, channel, address)
    WHERE address <> ''
),
reached AS (
    SELECT nonprofit_id, supporter_id, supporter_id AS other FROM supporters
    UNION
    SELECT r.nonprofit_id, r.supporter_id, l.other
    FROM reached r
    JOIN links l ON l.supporter_id = r.other
)
SELECT supporter_id, nonprofit_id, min(other) AS person_id, count(*) AS records
FROM reached
GROUP BY ALL
