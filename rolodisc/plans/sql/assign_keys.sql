-- Consecutive client ids for the sign-ups, after the highest stored one.
SELECT request_id,
       (SELECT coalesce(max(client_id), 0) FROM directory_clients)
           + row_number() OVER (ORDER BY request_id) AS client_id
FROM (SELECT DISTINCT request_id FROM directory_requests WHERE request_type = 'add_client')
