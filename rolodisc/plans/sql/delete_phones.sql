-- The rows that each request to delete a phone removes; only the first for a number finds any.
WITH asked AS (
    SELECT DISTINCT request_id, client_id, phone,
           request_id = min(request_id) OVER (PARTITION BY client_id, phone) AS is_first
    FROM directory_requests
    WHERE request_type = 'delete_phone'
)
SELECT request_id, asked.client_id, if(count(phone_id) > 0, 'applied', 'not_found') AS status,
       count(phone_id) AS rows_affected
FROM asked
LEFT JOIN phones ON phones.client_id = asked.client_id AND phone_number = if(is_first, phone, NULL)
GROUP BY request_id, asked.client_id
