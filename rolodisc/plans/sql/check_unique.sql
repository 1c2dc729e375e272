-- Genre names and client emails that are offered twice, or offered and stored.
WITH offered (table_name, column_name, id, clash_value) AS (
    SELECT 'genres', 'name', line_id, name[:50]
    FROM catalog_feed
    WHERE verb = 'insert' AND target_table = 'genres' AND length(rtrim(name, ' ')) <= 50
    UNION
    SELECT 'directory_clients', 'email', request_id, email[:255]
    FROM directory_requests
    WHERE request_type = 'add_client' AND length(rtrim(email, ' ')) <= 255
),
held (table_name, clash_value) AS (
    SELECT 'genres', name FROM genres
    UNION SELECT 'directory_clients', email FROM directory_clients
)
SELECT table_name, column_name, clash_value, count(*) AS offer_count,
       count(held.clash_value) > 0 AS is_stored
FROM offered LEFT JOIN held USING (table_name, clash_value)
GROUP BY table_name, column_name, clash_value
HAVING offer_count > 1 OR is_stored
