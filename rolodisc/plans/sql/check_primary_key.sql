-- Keys that several insert lines offer, or that are offered and stored.
WITH offered AS (
    SELECT DISTINCT line_id, target_table AS table_name,
           CASE target_table
               WHEN 'artists' THEN artist_id::VARCHAR
               WHEN 'genres' THEN genre_id::VARCHAR
               WHEN 'artist_genre' THEN artist_id || ',' || genre_id
               WHEN 'albums' THEN album_id::VARCHAR
               WHEN 'artist_album' THEN artist_id || ',' || album_id
               WHEN 'tracks' THEN track_id::VARCHAR
               WHEN 'compilations' THEN compilation_id::VARCHAR
               WHEN 'compilation_track' THEN compilation_id || ',' || track_id
           END AS row_key
    FROM catalog_feed
    WHERE verb = 'insert'
),
held (table_name, row_key) AS (
    SELECT 'artists', artist_id::VARCHAR FROM artists
    UNION SELECT 'genres', genre_id::VARCHAR FROM genres
    UNION SELECT 'artist_genre', artist_id || ',' || genre_id FROM artist_genre
    UNION SELECT 'albums', album_id::VARCHAR FROM albums
    UNION SELECT 'artist_album', artist_id || ',' || album_id FROM artist_album
    UNION SELECT 'tracks', track_id::VARCHAR FROM tracks
    UNION SELECT 'compilations', compilation_id::VARCHAR FROM compilations
    UNION SELECT 'compilation_track', compilation_id || ',' || track_id FROM compilation_track
)
SELECT table_name, row_key, count(*) AS line_count, min(line_id) AS first_line_id,
       count(held.row_key) > 0 AS is_stored
FROM offered LEFT JOIN held USING (table_name, row_key)
WHERE row_key IS NOT NULL
GROUP BY table_name, row_key
HAVING line_count > 1 OR is_stored
