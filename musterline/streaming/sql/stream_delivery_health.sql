-- The hourly figures of the distinct replies.
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', replied_at))) AS hour_start,
       count(*) AS replies, count(*) FILTER (status_code BETWEEN 200 AND 299) AS successes,
       count(*) FILTER (status_code IS NULL) AS timeouts, count(*) FILTER (attempt > 1) AS retries,
       avg(latency_ms) AS mean_latency_ms, max(latency_ms) AS max_latency_ms
FROM (SELECT DISTINCT * FROM service_replies)
GROUP BY ALL
