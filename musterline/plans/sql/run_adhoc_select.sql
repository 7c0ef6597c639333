-- The givers whose last paid donation was before August 2023.
SELECT nonprofit_id, supporter_id, count(*) AS gifts,
       sum(coalesce(amount_cents, 0))::BIGINT AS total_cents, max(donated_at) AS last_gift_at
FROM (SELECT DISTINCT * FROM donations WHERE status = 'paid' AND supporter_id IS NOT NULL)
GROUP BY ALL
HAVING max(donated_at) < TIMESTAMPTZ '2023-08-01 00:00:00+00'
