-- Required columns that an insert line leaves null.
WITH tested AS (
    SELECT line_id, target_table AS table_name, unnest([
        if(artist_id IS NULL AND target_table IN ('artists', 'artist_genre', 'artist_album'),
           'artist_id', NULL),
        if(genre_id IS NULL AND target_table IN ('genres', 'artist_genre'), 'genre_id', NULL),
        if(album_id IS NULL AND target_table IN ('albums', 'artist_album', 'tracks'),
           'album_id', NULL),
        if(track_id IS NULL AND target_table IN ('tracks', 'compilation_track'), 'track_id', NULL),
        if(compilation_id IS NULL AND target_table IN ('compilations', 'compilation_track'),
           'compilation_id', NULL),
        if(name IS NULL AND target_table IN ('artists', 'genres'), 'name', NULL),
        if(title IS NULL AND target_table IN ('albums', 'tracks', 'compilations'), 'title', NULL),
        if(release_year IS NULL AND target_table IN ('albums', 'compilations'),
           'release_year', NULL)
    ]) AS column_name
    FROM catalog_feed
    WHERE verb = 'insert'
)
SELECT DISTINCT * FROM tested WHERE column_name IS NOT NULL
