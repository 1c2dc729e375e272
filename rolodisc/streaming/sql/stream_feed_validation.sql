-- The verdict on each insert line, judged alone against the stored tables.
WITH lines AS (
    SELECT DISTINCT line_id, target_table,
           CASE target_table
               WHEN 'artists' THEN [artist_id]
               WHEN 'genres' THEN [genre_id]
               WHEN 'artist_genre' THEN [artist_id, genre_id]
               WHEN 'albums' THEN [album_id]
               WHEN 'artist_album' THEN [artist_id, album_id]
               WHEN 'tracks' THEN [track_id]
               WHEN 'compilations' THEN [compilation_id]
               WHEN 'compilation_track' THEN [compilation_id, track_id]
           END AS key,
           CASE WHEN target_table = 'artists' THEN length(rtrim(name, ' ')) - 100
                WHEN target_table = 'genres' THEN length(rtrim(name, ' ')) - 50
                WHEN target_table IN ('albums', 'tracks', 'compilations')
                    THEN length(rtrim(title, ' ')) - 255
                ELSE 0 END AS excess,
           target_table IN ('albums', 'compilations') AND release_year IS NULL
               OR target_table = 'tracks' AND album_id IS NULL AS lacks_number
    FROM catalog_feed
    WHERE verb = 'insert'
),
held (target_table, key) AS (
    SELECT 'artists', [artist_id] FROM artists
    UNION SELECT 'genres', [genre_id] FROM genres
    UNION SELECT 'artist_genre', [artist_id, genre_id] FROM artist_genre
    UNION SELECT 'albums', [album_id] FROM albums
    UNION SELECT 'artist_album', [artist_id, album_id] FROM artist_album
    UNION SELECT 'tracks', [track_id] FROM tracks
    UNION SELECT 'compilations', [compilation_id] FROM compilations
    UNION SELECT 'compilation_track', [compilation_id, track_id] FROM compilation_track
)
SELECT line_id, target_table,
       CASE WHEN key IS NULL THEN 'unknown_table'
            WHEN list_count(key) < len(key) OR excess IS NULL OR lacks_number THEN 'not_null'
            WHEN excess > 0 THEN 'length'
            WHEN held.key IS NOT NULL THEN 'primary_key'
            ELSE 'passed' END AS verdict
FROM lines LEFT JOIN held USING (target_table, key)
