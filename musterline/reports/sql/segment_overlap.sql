-- The shared and exclusive members of each pair of a tenant's segments.
WITH members AS (
    SELECT DISTINCT nonprofit_id, segment_id, supporter_id
    FROM segmented_supporter_read
    WHERE deleted IS NOT TRUE
),
sizes AS (
    SELECT nonprofit_id, segment_id, count(*) AS size FROM members GROUP BY ALL
),
shared AS (
    SELECT nonprofit_id, a.segment_id AS segment_a, b.segment_id AS segment_b, count(*) AS n
    FROM members a
    JOIN members b USING (nonprofit_id, supporter_id)
    GROUP BY ALL
),
pairs AS (
    SELECT nonprofit_id, a.segment_id AS segment_a, b.segment_id AS segment_b,
           a.size AS size_a, b.size AS size_b
    FROM sizes a
    JOIN sizes b USING (nonprofit_id)
    WHERE a.segment_id < b.segment_id
)
SELECT nonprofit_id, segment_a, segment_b, coalesce(n, 0) AS in_both, size_a - in_both AS only_a,
       size_b - in_both AS only_b, in_both / (size_a + size_b - in_both) AS jaccard
FROM pairs
LEFT JOIN shared USING (nonprofit_id, segment_a, segment_b)
