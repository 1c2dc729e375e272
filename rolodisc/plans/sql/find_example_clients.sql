-- The clients that the example search finds.
SELECT client_id, first_name, last_name, email
FROM directory_clients
WHERE contains(lower(first_name), 'а') AND contains(lower(last_name), 'ов')
  AND lower(email) LIKE '%@_ail%.example%'
  AND client_id IN (SELECT client_id FROM phones WHERE phone_number LIKE '%999%7%')
