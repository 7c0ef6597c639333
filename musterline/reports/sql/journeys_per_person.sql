-- Which new records start a journey if each person gets only one.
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
),
people AS (
    SELECT nonprofit_id, supporter_id, min(other) AS person FROM reached GROUP BY ALL
),
members AS (
    SELECT DISTINCT nonprofit_id, segment_id, supporter_id
    FROM segmented_supporter_read
    WHERE deleted IS NOT TRUE
),
latest AS (
    SELECT *
    FROM filter_extracts
    QUALIFY run_date = max(run_date) OVER (PARTITION BY nonprofit_id, segment_id)
),
candidates AS (
    SELECT nonprofit_id, segment_id, supporter_id
    FROM latest
    QUALIFY bool_and(supporter_id IS NOT NULL) OVER (PARTITION BY nonprofit_id, segment_id)
),
first_builds AS (
    SELECT nonprofit_id, segments_id AS segment_id, TRUE AS first_build
    FROM supporter_segments
    WHERE status IN ('pending', 'pending_error')
),
added AS (
    FROM candidates EXCEPT FROM members
),
journeys AS (
    SELECT added.*, coalesce(person, supporter_id) AS person_id
    FROM added
    ANTI JOIN first_builds USING (nonprofit_id, segment_id)
    LEFT JOIN people USING (nonprofit_id, supporter_id)
),
known AS (
    SELECT DISTINCT nonprofit_id, segment_id, person AS person_id, TRUE AS was_member
    FROM members
    JOIN people USING (nonprofit_id, supporter_id)
)
SELECT nonprofit_id, segment_id, supporter_id, person_id,
       CASE WHEN was_member THEN 'known'
            WHEN supporter_id = min(supporter_id) OVER person THEN 'start'
            ELSE 'duplicate' END AS verdict
FROM journeys
LEFT JOIN known USING (nonprofit_id, segment_id, person_id)
WINDOW person AS (PARTITION BY nonprofit_id, segment_id, person_id)
