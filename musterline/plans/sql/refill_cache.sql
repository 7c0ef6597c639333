-- The batches and ids that it takes to send each tenant all its live members.
WITH members AS (
    SELECT DISTINCT nonprofit_id, segment_id, supporter_id
    FROM segmented_supporter_read
    WHERE deleted IS NOT TRUE
),
sizes AS (
    SELECT nonprofit_id, segment_id, count(*) AS size FROM members GROUP BY ALL
)
SELECT nonprofit_id, 'insert-segment' AS operation,
       sum((size + 4999) // 5000)::BIGINT AS batches_delivered, sum(size)::BIGINT AS ids_delivered,
       0::BIGINT AS batches_failed, 0::BIGINT AS ids_failed
FROM sizes
GROUP BY nonprofit_id
