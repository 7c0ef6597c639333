-- The monthly giving of each segment's members.
WITH members AS (
    SELECT DISTINCT nonprofit_id, segment_id, supporter_id
    FROM segmented_supporter_read
    WHERE deleted IS NOT TRUE
),
sizes AS (
    SELECT nonprofit_id, segment_id, count(*) AS size FROM members GROUP BY ALL
),
gifts AS (
    SELECT DISTINCT *
    FROM donations
    WHERE status = 'paid' AND amount_cents > 0 AND supporter_id IS NOT NULL
)
SELECT nonprofit_id, segment_id,
       date_trunc('month', make_timestamp(epoch_us(donated_at)))::DATE AS month_start,
       count(DISTINCT supporter_id) AS givers, count(*) AS gifts,
       sum(amount_cents)::BIGINT AS total_cents, sum(amount_cents) / max(size) AS cents_per_member
FROM members
JOIN gifts USING (nonprofit_id, supporter_id)
JOIN sizes USING (nonprofit_id, segment_id)
GROUP BY ALL
