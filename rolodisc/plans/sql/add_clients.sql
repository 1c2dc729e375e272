-- The outcome of each sign-up; the first valid one for a free email gets it.
WITH asked AS (
    SELECT DISTINCT request_id, first_name, last_name, email, coalesce(phones, []) AS numbers
    FROM directory_requests
    WHERE request_type = 'add_client'
),
valid AS (
    SELECT request_id, first_name[:100] AS first_name, last_name[:100] AS last_name,
           email[:255] AS email, [number[:20] FOR number IN numbers] AS numbers
    FROM asked
    WHERE length(rtrim(first_name, ' ')) <= 100 AND length(rtrim(last_name, ' ')) <= 100
      AND (email IS NULL OR length(rtrim(email, ' ')) <= 255)
      AND len([1 FOR number IN numbers IF length(rtrim(number, ' ')) <= 20]) = len(numbers)
),
accepted AS (
    FROM valid ANTI JOIN directory_clients USING (email)
    QUALIFY email IS NULL OR request_id = min(request_id) OVER (PARTITION BY email)
),
used AS (SELECT client_id FROM directory_clients UNION SELECT client_id FROM phones),
keyed AS (
    SELECT *, (SELECT coalesce(max(client_id), 0) FROM used)
                  + row_number() OVER (ORDER BY request_id) AS client_id
    FROM accepted
)
SELECT request_id, if(client_id IS NULL, 'rejected', 'applied') AS status,
       CASE WHEN valid.request_id IS NULL THEN 'invalid'
            WHEN client_id IS NULL THEN 'email_taken' END AS reason,
       client_id, keyed.first_name, keyed.last_name, keyed.email, len(keyed.numbers) AS phone_rows,
       if(keyed.numbers = [], '', array_to_string(keyed.numbers, '|')) AS phones
FROM asked LEFT JOIN valid USING (request_id) LEFT JOIN keyed USING (request_id)
