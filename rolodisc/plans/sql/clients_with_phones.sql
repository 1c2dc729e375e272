-- Every client with its distinct non-empty numbers, oldest first.
WITH numbers AS (
    SELECT client_id, phone_number, min(phone_id) AS first_id
    FROM phones
    WHERE phone_number != ''
    GROUP BY ALL
)
SELECT client_id AS id, first_name, last_name, email, count(first_id) AS phone_count,
       coalesce(string_agg(phone_number, '|' ORDER BY first_id), '') AS phones
FROM directory_clients LEFT JOIN numbers USING (client_id)
GROUP BY ALL
ORDER BY id
