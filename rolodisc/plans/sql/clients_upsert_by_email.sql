-- Per email of the valid sign-ups: its client, the latest names and the numbers it gains.
WITH valid AS (
    SELECT DISTINCT request_id, first_name[:100] AS first_name, last_name[:100] AS last_name,
           email[:255] AS email, [number[:20] FOR number IN phones] AS numbers
    FROM directory_requests
    WHERE request_type = 'add_client' AND length(rtrim(email, ' ')) BETWEEN 1 AND 255
      AND length(rtrim(first_name, ' ')) <= 100 AND length(rtrim(last_name, ' ')) <= 100
      AND len([1 FOR number IN phones IF length(rtrim(number, ' ')) <= 20])
          IS NOT DISTINCT FROM len(phones)
),
holders AS (SELECT email, min(client_id) AS holder_id FROM directory_clients GROUP BY email),
lacking AS (
    SELECT email, unnest(numbers) AS number FROM valid
    EXCEPT SELECT email, phone_number FROM holders JOIN phones ON client_id = holder_id
),
used AS (SELECT client_id FROM directory_clients UNION SELECT client_id FROM phones)
SELECT email,
       coalesce(holder_id, (SELECT coalesce(max(client_id), 0) FROM used)
           + row_number() OVER (PARTITION BY holder_id ORDER BY min(request_id))) AS client_id,
       arg_max(first_name, request_id) AS first_name, arg_max(last_name, request_id) AS last_name,
       if(holder_id IS NULL, 'inserted', 'updated') AS outcome, count(*) AS request_count,
       (SELECT count(*) FROM lacking WHERE email = valid.email AND number != '') AS phones_added
FROM valid LEFT JOIN holders USING (email)
GROUP BY valid.email, holder_id
