-- Each giver's three tiers within the tenant.
WITH gifts AS (
    SELECT DISTINCT *
    FROM donations
    WHERE status = 'paid' AND amount_cents > 0 AND supporter_id IS NOT NULL
),
givers AS (
    SELECT nonprofit_id, supporter_id, max(donated_at) AS last_gift_at, count(*) AS gifts,
           sum(amount_cents)::BIGINT AS total_cents
    FROM gifts
    GROUP BY ALL
)
SELECT *,
       (1 + 5 * (rank() OVER (tenant ORDER BY last_gift_at) - 1) // count(*) OVER tenant)::INT
           AS recency_tier,
       (1 + 5 * (rank() OVER (tenant ORDER BY gifts) - 1) // count(*) OVER tenant)::INT
           AS frequency_tier,
       (1 + 5 * (rank() OVER (tenant ORDER BY total_cents) - 1) // count(*) OVER tenant)::INT
           AS amount_tier
FROM givers
WINDOW tenant AS (PARTITION BY nonprofit_id)
