-- Requests, and late ones, per hour sent and type.
SELECT date_trunc('hour', sent_at) AS hour_start, request_type, count(*) AS request_count,
       count(*) FILTER (received_at - sent_at > INTERVAL 10 MINUTE) AS late_count
FROM (SELECT DISTINCT * FROM directory_requests WHERE sent_at IS NOT NULL)
GROUP BY ALL
