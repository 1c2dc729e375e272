-- The outcome of each request to add a phone.
WITH judged AS (
    SELECT DISTINCT request_id, client_id, phone,
           CASE WHEN client_id IS NULL OR phone IS NULL OR length(rtrim(phone, ' ')) > 20
                    THEN 'invalid'
                WHEN client_id NOT IN (SELECT client_id FROM directory_clients)
                    THEN 'unknown_client' END AS reason
    FROM directory_requests
    WHERE request_type = 'add_phone'
)
SELECT request_id, client_id, if(reason IS NULL, 'applied', 'rejected') AS status, reason,
       CASE WHEN reason IS NULL THEN (SELECT coalesce(max(phone_id), 0) FROM phones)
           + row_number() OVER (PARTITION BY reason ORDER BY request_id) END AS phone_id,
       CASE WHEN reason IS NULL THEN phone[:20] END AS phone_number
FROM judged
