-- The rows erased and left per segment.
WITH copies AS (
    SELECT *, TRUE AS in_primary FROM segmented_supporter
    UNION ALL
    SELECT *, FALSE FROM segmented_supporter_read
),
marked AS (
    SELECT *, supporter_id IN (
        SELECT supporter_id FROM supporters WHERE erase_requested_at IS NOT NULL
    ) AS erased
    FROM copies
)
SELECT nonprofit_id, segment_id,
       count(*) FILTER (in_primary AND erased) AS primary_erased,
       count(*) FILTER (in_primary AND NOT erased) AS primary_left,
       count(*) FILTER (NOT in_primary AND erased) AS read_erased,
       count(*) FILTER (NOT in_primary AND NOT erased) AS read_left,
       count(DISTINCT supporter_id) FILTER (NOT in_primary AND erased) AS cache_removals
FROM marked
GROUP BY ALL
