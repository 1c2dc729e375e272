-- The declared columns of the ten tables; the catalogue is filled and the directory empty.
WITH declared (table_name, column_name, ordinal, data_type, max_length) AS (
    VALUES
        ('artists', 'artist_id', 1, 'bigint', NULL),
        ('artists', 'name', 2, 'string', 100),
        ('genres', 'genre_id', 1, 'bigint', NULL),
        ('genres', 'name', 2, 'string', 50),
        ('artist_genre', 'artist_id', 1, 'bigint', NULL),
        ('artist_genre', 'genre_id', 2, 'bigint', NULL),
        ('albums', 'album_id', 1, 'bigint', NULL),
        ('albums', 'title', 2, 'string', 255),
        ('albums', 'release_year', 3, 'int', NULL),
        ('artist_album', 'artist_id', 1, 'bigint', NULL),
        ('artist_album', 'album_id', 2, 'bigint', NULL),
        ('tracks', 'track_id', 1, 'bigint', NULL),
        ('tracks', 'title', 2, 'string', 255),
        ('tracks', 'duration_seconds', 3, 'int', NULL),
        ('tracks', 'album_id', 4, 'bigint', NULL),
        ('compilations', 'compilation_id', 1, 'bigint', NULL),
        ('compilations', 'title', 2, 'string', 255),
        ('compilations', 'release_year', 3, 'int', NULL),
        ('compilation_track', 'compilation_id', 1, 'bigint', NULL),
        ('compilation_track', 'track_id', 2, 'bigint', NULL),
        ('directory_clients', 'client_id', 1, 'bigint', NULL),
        ('directory_clients', 'first_name', 2, 'string', 100),
        ('directory_clients', 'last_name', 3, 'string', 100),
        ('directory_clients', 'email', 4, 'string', 255),
        ('phones', 'phone_id', 1, 'bigint', NULL),
        ('phones', 'client_id', 2, 'bigint', NULL),
        ('phones', 'phone_number', 3, 'string', 20)
),
sizes (table_name, row_count) AS (
    SELECT 'artists', count(*) FROM artists
    UNION ALL SELECT 'genres', count(*) FROM genres
    UNION ALL SELECT 'artist_genre', count(*) FROM artist_genre
    UNION ALL SELECT 'albums', count(*) FROM albums
    UNION ALL SELECT 'artist_album', count(*) FROM artist_album
    UNION ALL SELECT 'tracks', count(*) FROM tracks
    UNION ALL SELECT 'compilations', count(*) FROM compilations
    UNION ALL SELECT 'compilation_track', count(*) FROM compilation_track
)
SELECT table_name, column_name, ordinal, data_type,
       column_name NOT IN ('duration_seconds', 'email') AS is_required,
       max_length, coalesce(row_count, 0) AS row_count
FROM declared LEFT JOIN sizes USING (table_name)
