-- The stored rows that delete lines name, and the rows that depend on those.
WITH lines AS (SELECT * FROM catalog_feed WHERE verb = 'delete'),
gone_artists AS (
    SELECT artist_id FROM artists
    INTERSECT SELECT artist_id FROM lines WHERE target_table = 'artists'
),
gone_genres AS (
    SELECT genre_id FROM genres INTERSECT SELECT genre_id FROM lines WHERE target_table = 'genres'
),
gone_albums AS (
    SELECT album_id FROM albums INTERSECT SELECT album_id FROM lines WHERE target_table = 'albums'
),
gone_compilations AS (
    SELECT compilation_id FROM compilations
    INTERSECT SELECT compilation_id FROM lines WHERE target_table = 'compilations'
),
gone_tracks AS (
    SELECT track_id,
           EXISTS (FROM lines WHERE target_table = 'tracks' AND track_id = t.track_id) AS is_named
    FROM tracks t
    WHERE is_named OR album_id IN (FROM gone_albums)
),
judged (table_name, row_key, is_named, lost_parent) AS (
    SELECT 'artists', artist_id::VARCHAR, true, false FROM gone_artists
    UNION ALL SELECT 'genres', genre_id::VARCHAR, true, false FROM gone_genres
    UNION ALL SELECT 'albums', album_id::VARCHAR, true, false FROM gone_albums
    UNION ALL SELECT 'compilations', compilation_id::VARCHAR, true, false FROM gone_compilations
    UNION ALL SELECT 'tracks', track_id::VARCHAR, is_named, true FROM gone_tracks
    UNION ALL
    SELECT 'artist_genre', artist_id || ',' || genre_id,
           EXISTS (FROM lines WHERE target_table = 'artist_genre'
                   AND artist_id = link.artist_id AND genre_id = link.genre_id),
           artist_id IN (FROM gone_artists) OR genre_id IN (FROM gone_genres)
    FROM artist_genre link
    UNION ALL
    SELECT 'artist_album', artist_id || ',' || album_id,
           EXISTS (FROM lines WHERE target_table = 'artist_album'
                   AND artist_id = link.artist_id AND album_id = link.album_id),
           artist_id IN (FROM gone_artists) OR album_id IN (FROM gone_albums)
    FROM artist_album link
    UNION ALL
    SELECT 'compilation_track', compilation_id || ',' || track_id,
           EXISTS (FROM lines WHERE target_table = 'compilation_track'
                   AND compilation_id = link.compilation_id AND track_id = link.track_id),
           compilation_id IN (FROM gone_compilations)
               OR track_id IN (SELECT track_id FROM gone_tracks)
    FROM compilation_track link
)
SELECT DISTINCT table_name, row_key, if(is_named, 'direct', 'cascade') AS cause
FROM judged
WHERE is_named OR lost_parent
