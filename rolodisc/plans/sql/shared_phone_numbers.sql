-- Numbers that several clients hold, compared by their digits; junk is ignored.
SELECT digits, count(DISTINCT client_id) AS client_count, count(*) AS row_count,
       count(DISTINCT phone_number) AS format_count, min(client_id) AS first_client_id
FROM (SELECT *, regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits FROM phones)
WHERE length(digits) >= 7 AND trim(digits, digits[1]) != ''
GROUP BY digits
HAVING client_count > 1
