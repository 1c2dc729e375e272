-- Each request once, with the day it was sent and whether it came late.
SELECT DISTINCT request_id, request_type, client_id,
       coalesce(sent_at, received_at)::DATE AS sent_date,
       coalesce(received_at - sent_at > INTERVAL 10 MINUTE, false) AS is_late
FROM directory_requests
