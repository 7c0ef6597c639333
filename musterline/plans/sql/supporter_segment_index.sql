-- The live segments of each supporter.
WITH members AS (
    SELECT DISTINCT nonprofit_id, segment_id, supporter_id
    FROM segmented_supporter_read
    WHERE deleted IS NOT TRUE
),
listed AS (
    SELECT m.nonprofit_id, supporter_id, list(segment_id ORDER BY segment_id) AS ids
    FROM members m
    JOIN supporter_segments d ON d.nonprofit_id = m.nonprofit_id AND d.segments_id = m.segment_id
    WHERE d.deleted IS NOT TRUE
    GROUP BY ALL
)
SELECT supporter_id, nonprofit_id, coalesce(ids, []) AS segment_ids,
       coalesce(len(ids), 0)::INT AS segment_count
FROM supporters
LEFT JOIN listed USING (nonprofit_id, supporter_id)
