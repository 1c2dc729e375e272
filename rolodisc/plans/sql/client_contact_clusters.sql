-- Clients connected by chains of shared numbers or emails.
WITH RECURSIVE numbers AS (
    SELECT client_id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits
    FROM phones SEMI JOIN directory_clients USING (client_id)
),
contacts (client_id, kind, contact) AS (
    SELECT client_id, 'phone', digits
    FROM numbers WHERE length(digits) >= 7 AND trim(digits, digits[1]) != ''
    UNION
    SELECT client_id, 'email', lower(trim(email, ' '))
    FROM directory_clients WHERE trim(email, ' ') != ''
),
links AS (
    SELECT DISTINCT a.client_id, b.client_id AS other_id
    FROM contacts a JOIN contacts b USING (kind, contact)
),
reached (client_id, origin_id) AS (
    SELECT client_id, client_id FROM directory_clients
    UNION
    SELECT other_id, origin_id FROM reached JOIN links USING (client_id) WHERE origin_id < other_id
)
SELECT client_id, min(origin_id) AS cluster_id,
       count(*) OVER (PARTITION BY min(origin_id)) AS cluster_size
FROM reached
GROUP BY client_id
