-- The counts of each extract, and whether it is free of null ids.
SELECT e.nonprofit_id, segment_id, run_date, count(*) AS row_count,
       count(*) - count(e.supporter_id) AS null_ids,
       count(DISTINCT e.supporter_id) AS distinct_ids,
       count(DISTINCT e.supporter_id) FILTER (s.supporter_id IS NULL) AS unknown_ids,
       count(*) = count(e.supporter_id) AS accepted
FROM filter_extracts e
LEFT JOIN supporters s ON s.nonprofit_id = e.nonprofit_id AND s.supporter_id = e.supporter_id
GROUP BY ALL
