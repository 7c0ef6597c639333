-- The gift with which each major giver reached 50,000 cents.
WITH gifts AS (
    SELECT DISTINCT *
    FROM donations
    WHERE status = 'paid' AND amount_cents > 0 AND supporter_id IS NOT NULL
),
running AS (
    SELECT *, sum(amount_cents) OVER (giver ORDER BY donated_at, donation_id) AS so_far,
           sum(amount_cents) OVER giver AS total
    FROM gifts
    WINDOW giver AS (PARTITION BY nonprofit_id, supporter_id)
)
SELECT nonprofit_id, supporter_id, donation_id, donated_at AS entered_at,
       total::BIGINT AS total_cents
FROM running
WHERE so_far >= 50000 AND so_far - amount_cents < 50000
