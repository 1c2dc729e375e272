-- Links of insert lines to parents that are neither stored nor offered.
WITH lines AS (SELECT DISTINCT * FROM catalog_feed WHERE verb = 'insert'),
ids (line_id, table_name, column_name, parent_table, missing_id) AS (
    SELECT line_id, target_table, 'artist_id', 'artists', artist_id
    FROM lines WHERE target_table IN ('artists', 'artist_genre', 'artist_album')
    UNION ALL SELECT line_id, target_table, 'genre_id', 'genres', genre_id
    FROM lines WHERE target_table IN ('genres', 'artist_genre')
    UNION ALL SELECT line_id, target_table, 'album_id', 'albums', album_id
    FROM lines WHERE target_table IN ('albums', 'artist_album', 'tracks')
    UNION ALL SELECT line_id, target_table, 'track_id', 'tracks', track_id
    FROM lines WHERE target_table IN ('tracks', 'compilation_track')
    UNION ALL SELECT line_id, target_table, 'compilation_id', 'compilations', compilation_id
    FROM lines WHERE target_table IN ('compilations', 'compilation_track')
),
known AS (
    SELECT parent_table, missing_id FROM ids WHERE table_name = parent_table
    UNION SELECT 'artists', artist_id FROM artists
    UNION SELECT 'genres', genre_id FROM genres
    UNION SELECT 'albums', album_id FROM albums
    UNION SELECT 'tracks', track_id FROM tracks
    UNION SELECT 'compilations', compilation_id FROM compilations
)
SELECT * FROM ids ANTI JOIN known USING (parent_table, missing_id) WHERE missing_id IS NOT NULL
