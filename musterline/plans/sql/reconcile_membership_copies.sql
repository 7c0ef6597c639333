-- The members whose row counts differ between the two tables.
WITH copies AS (
    SELECT *, TRUE AS in_primary FROM segmented_supporter
    UNION ALL
    SELECT *, FALSE FROM segmented_supporter_read
),
counted AS (
    SELECT nonprofit_id, segment_id, supporter_id,
           count(*) FILTER (in_primary AND deleted IS NOT TRUE) AS primary_live,
           count(*) FILTER (in_primary AND deleted) AS primary_deleted,
           count(*) FILTER (NOT in_primary AND deleted IS NOT TRUE) AS read_live,
           count(*) FILTER (NOT in_primary AND deleted) AS read_deleted
    FROM copies
    GROUP BY ALL
)
SELECT *, (primary_live > 0) <> (read_live > 0) AS membership_differs
FROM counted
WHERE primary_live <> read_live OR primary_deleted <> read_deleted
