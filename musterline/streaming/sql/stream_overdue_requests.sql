-- The requests without a success within ten minutes.
SELECT q.request_id, nonprofit_id, segment_id, requested_at, count(replied_at) AS timely_replies
FROM (SELECT DISTINCT * FROM change_requests) q
LEFT JOIN (SELECT DISTINCT * FROM service_replies) r
    ON r.request_id = q.request_id
    AND replied_at BETWEEN requested_at AND requested_at + INTERVAL 10 MINUTES
GROUP BY ALL
HAVING count(*) FILTER (status_code BETWEEN 200 AND 299) = 0
