-- The stored and added phone rows that no later request deletes, of clients that stay.
WITH added (client_id, phone_number, request_id) AS (
    SELECT client_id, phone_number, NULL FROM phones
    UNION ALL
    SELECT DISTINCT client_id, phone[:20], request_id
    FROM directory_requests
    WHERE request_type = 'add_phone' AND length(rtrim(phone, ' ')) <= 20
),
staying AS (
    SELECT client_id FROM directory_clients
    EXCEPT SELECT client_id FROM directory_requests WHERE request_type = 'delete_client'
)
SELECT client_id, phone_number, count(*) AS row_count
FROM added JOIN staying USING (client_id)
WHERE NOT EXISTS (
    FROM directory_requests later
    WHERE request_type = 'delete_phone' AND later.client_id = added.client_id
      AND phone = phone_number AND coalesce(later.request_id > added.request_id, true)
)
GROUP BY ALL
