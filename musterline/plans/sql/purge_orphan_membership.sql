-- The members of deleted and undefined segments.
WITH copies AS (
    SELECT *, TRUE AS in_primary FROM segmented_supporter
    UNION ALL
    SELECT *, FALSE FROM segmented_supporter_read
)
SELECT c.nonprofit_id, segment_id, supporter_id,
       if(d.segments_id IS NULL, 'undefined', 'deleted') AS reason,
       count(*) FILTER (in_primary) AS primary_rows, count(*) FILTER (NOT in_primary) AS read_rows
FROM copies c
LEFT JOIN supporter_segments d ON d.nonprofit_id = c.nonprofit_id AND d.segments_id = c.segment_id
WHERE d.segments_id IS NULL OR d.deleted
GROUP BY ALL
