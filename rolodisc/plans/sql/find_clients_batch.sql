-- Every search in the log with every stored client that it finds.
WITH searches AS (
    SELECT DISTINCT request_id,
           '%' || lower(nullif(first_name, '')) || '%' AS first_pattern,
           '%' || lower(nullif(last_name, '')) || '%' AS last_pattern,
           '%' || lower(nullif(email, '')) || '%' AS email_pattern,
           '%' || lower(nullif(phone, '')) || '%' AS phone_pattern
    FROM directory_requests
    WHERE request_type = 'find_client'
),
by_phone AS (
    SELECT request_id, client_id
    FROM searches JOIN phones ON lower(phone_number) LIKE phone_pattern ESCAPE '\'
)
SELECT request_id, client_id, first_name, last_name, email
FROM searches JOIN directory_clients
  ON (first_pattern IS NULL OR lower(first_name) LIKE first_pattern ESCAPE '\')
 AND (last_pattern IS NULL OR lower(last_name) LIKE last_pattern ESCAPE '\')
 AND (email_pattern IS NULL OR lower(email) LIKE email_pattern ESCAPE '\')
WHERE coalesce(first_pattern, last_pattern, email_pattern, phone_pattern) IS NOT NULL
  AND (phone_pattern IS NULL OR (request_id, client_id) IN (FROM by_phone))
