-- Violations of each declared rule among the stored rows plus the unchecked insert lines.
WITH extended AS (
    SELECT DISTINCT * FROM catalog_feed WHERE verb = 'insert'
    UNION ALL BY NAME SELECT 'artists' AS target_table, * FROM artists
    UNION ALL BY NAME SELECT 'genres' AS target_table, * FROM genres
    UNION ALL BY NAME SELECT 'artist_genre' AS target_table, * FROM artist_genre
    UNION ALL BY NAME SELECT 'albums' AS target_table, * FROM albums
    UNION ALL BY NAME SELECT 'artist_album' AS target_table, * FROM artist_album
    UNION ALL BY NAME SELECT 'tracks' AS target_table, * FROM tracks
    UNION ALL BY NAME SELECT 'compilations' AS target_table, * FROM compilations
    UNION ALL BY NAME SELECT 'compilation_track' AS target_table, * FROM compilation_track
),
declared (table_name, primary_key, required, texts, max_length, uniques, links) AS (
    VALUES
        ('artists', 'artist_id', ['artist_id', 'name'], ['name'], 100, [], []),
        ('genres', 'genre_id', ['genre_id', 'name'], ['name'], 50, ['name'], []),
        ('artist_genre', 'artist_id,genre_id', ['artist_id', 'genre_id'], [], NULL, [],
         ['artist_id', 'genre_id']),
        ('albums', 'album_id', ['album_id', 'title', 'release_year'], ['title'], 255, [], []),
        ('artist_album', 'artist_id,album_id', ['artist_id', 'album_id'], [], NULL, [],
         ['artist_id', 'album_id']),
        ('tracks', 'track_id', ['track_id', 'title', 'album_id'], ['title'], 255, [], ['album_id']),
        ('compilations', 'compilation_id', ['compilation_id', 'title', 'release_year'], ['title'],
         255, [], []),
        ('compilation_track', 'compilation_id,track_id', ['compilation_id', 'track_id'], [], NULL,
         [], ['compilation_id', 'track_id'])
),
rules (table_name, max_length, rule_name, column_name) AS (
    SELECT table_name, max_length, 'primary_key', primary_key FROM declared
    UNION ALL SELECT table_name, max_length, 'not_null', unnest(required) FROM declared
    UNION ALL SELECT table_name, max_length, 'length', unnest(texts) FROM declared
    UNION ALL SELECT table_name, max_length, 'unique', unnest(uniques) FROM declared
    UNION ALL SELECT table_name, max_length, 'foreign_key', unnest(links) FROM declared
),
cells AS (
    SELECT rules.*,
           CASE column_name
               WHEN 'name' THEN name
               WHEN 'title' THEN title
               WHEN 'release_year' THEN release_year::VARCHAR
               WHEN 'artist_id' THEN artist_id::VARCHAR
               WHEN 'genre_id' THEN genre_id::VARCHAR
               WHEN 'album_id' THEN album_id::VARCHAR
               WHEN 'track_id' THEN track_id::VARCHAR
               WHEN 'compilation_id' THEN compilation_id::VARCHAR
               WHEN 'artist_id,genre_id' THEN artist_id || ',' || genre_id
               WHEN 'artist_id,album_id' THEN artist_id || ',' || album_id
               WHEN 'compilation_id,track_id' THEN compilation_id || ',' || track_id
           END AS cell
    FROM rules JOIN extended ON target_table = table_name
),
parents AS (SELECT DISTINCT column_name, cell FROM cells WHERE rule_name = 'primary_key'),
judged AS (
    SELECT table_name, rule_name, column_name,
           coalesce(CASE rule_name
               WHEN 'not_null' THEN cell IS NULL
               WHEN 'length' THEN length(rtrim(cell, ' ')) > max_length
               WHEN 'foreign_key' THEN cell IS NOT NULL AND parents.cell IS NULL
               ELSE count(cell) OVER (PARTITION BY table_name, rule_name, cell) > 1
           END, false) AS is_broken
    FROM cells LEFT JOIN parents USING (column_name, cell)
)
SELECT table_name, rule_name, column_name, count(is_broken) AS rows_checked,
       count(*) FILTER (is_broken) AS violations
FROM rules LEFT JOIN judged USING (table_name, rule_name, column_name)
GROUP BY ALL
