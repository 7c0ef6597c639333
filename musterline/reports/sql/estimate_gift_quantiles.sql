-- The exact percentiles of the gifts of each segment's members.
WITH members AS (
    SELECT DISTINCT nonprofit_id, segment_id, supporter_id
    FROM segmented_supporter_read
    WHERE deleted IS NOT TRUE
),
gifts AS (
    SELECT DISTINCT *
    FROM donations
    WHERE status = 'paid' AND amount_cents > 0 AND supporter_id IS NOT NULL
),
amounts AS (
    SELECT nonprofit_id, segment_id, count(*) AS gifts, list_sort(list(amount_cents)) AS cents
    FROM members
    JOIN gifts USING (nonprofit_id, supporter_id)
    GROUP BY ALL
)
SELECT nonprofit_id, segment_id, gifts, cents[(50 * gifts + 99) // 100] AS p50_cents,
       cents[(90 * gifts + 99) // 100] AS p90_cents, cents[(99 * gifts + 99) // 100] AS p99_cents
FROM amounts
