-- What each request to delete a client removes; only the first for a client finds it.
WITH asked AS (
    SELECT DISTINCT request_id, client_id,
           request_id = min(request_id) OVER (PARTITION BY client_id)
               AND client_id IN (SELECT client_id FROM directory_clients) AS is_found
    FROM directory_requests
    WHERE request_type = 'delete_client'
)
SELECT request_id, client_id, if(is_found, 'applied', 'not_found') AS status,
       if(is_found, 1, 0)::BIGINT AS rows_affected,
       if(is_found, (SELECT count(*) FROM phones WHERE client_id = asked.client_id), 0)
           AS phones_removed
FROM asked
