-- Violations of each declared rule in the stored directory.
WITH client_rules AS (
    SELECT 'directory_clients' AS table_name, count(*) AS rows_checked,
           count(*) - count(client_id) AS "not_null client_id",
           count(*) - count(first_name) AS "not_null first_name",
           count(*) - count(last_name) AS "not_null last_name",
           count(*) FILTER (length(rtrim(first_name, ' ')) > 100) AS "length first_name",
           count(*) FILTER (length(rtrim(last_name, ' ')) > 100) AS "length last_name",
           count(*) FILTER (length(rtrim(email, ' ')) > 255) AS "length email",
           count(*) FILTER (with_key > 1) AS "primary_key client_id",
           count(*) FILTER (with_email > 1) AS "unique email"
    FROM (
        SELECT *, count(client_id) OVER (PARTITION BY client_id) AS with_key,
               count(email) OVER (PARTITION BY email) AS with_email
        FROM directory_clients
    )
),
phone_rules AS (
    SELECT 'phones' AS table_name, count(*) AS rows_checked,
           count(*) - count(phone_id) AS "not_null phone_id",
           count(*) - count(client_id) AS "not_null client_id",
           count(*) - count(phone_number) AS "not_null phone_number",
           count(*) FILTER (length(rtrim(phone_number, ' ')) > 20) AS "length phone_number",
           count(*) FILTER (with_key > 1) AS "primary_key phone_id",
           count(client_id) FILTER (NOT has_client) AS "foreign_key client_id"
    FROM (
        SELECT *, count(phone_id) OVER (PARTITION BY phone_id) AS with_key,
               EXISTS (FROM directory_clients WHERE client_id = phones.client_id) AS has_client
        FROM phones
    )
)
SELECT table_name, split_part(rule, ' ', 1) AS rule_name, split_part(rule, ' ', 2) AS column_name,
       rows_checked, violations
FROM (
    UNPIVOT (FROM client_rules UNION ALL BY NAME FROM phone_rules)
    ON COLUMNS(* EXCLUDE (table_name, rows_checked)) INTO NAME rule VALUE violations
)
