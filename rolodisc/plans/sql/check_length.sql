-- Names and titles of insert lines that exceed their limit, trailing spaces aside.
WITH limits (table_name, column_name, max_length) AS (
    VALUES ('artists', 'name', 100), ('genres', 'name', 50), ('albums', 'title', 255),
           ('tracks', 'title', 255), ('compilations', 'title', 255)
)
SELECT DISTINCT line_id, table_name, column_name,
       length(rtrim(if(column_name = 'name', name, title), ' '))::INT AS text_length, max_length
FROM catalog_feed JOIN limits ON target_table = table_name
WHERE verb = 'insert' AND text_length > max_length
