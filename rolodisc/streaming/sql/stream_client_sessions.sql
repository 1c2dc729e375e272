-- Each client's requests, split at pauses of over thirty minutes.
WITH requests AS (
    SELECT client_id, sent_at,
           sent_at - lag(sent_at) OVER (PARTITION BY client_id ORDER BY sent_at) AS pause
    FROM (SELECT DISTINCT request_id, client_id, sent_at FROM directory_requests)
    WHERE client_id IS NOT NULL AND sent_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY client_id ORDER BY sent_at) AS session_no
    FROM requests
)
SELECT client_id, min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS request_count
FROM numbered
GROUP BY client_id, session_no
