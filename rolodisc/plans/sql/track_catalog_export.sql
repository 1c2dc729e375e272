-- One wide row per track of a known album.
WITH credits AS (SELECT DISTINCT * FROM artist_album JOIN artists USING (artist_id)),
artist_lists AS (
    SELECT album_id, string_agg(name, '|' ORDER BY artist_id) AS artist_names
    FROM credits
    GROUP BY album_id
),
genre_lists AS (
    SELECT album_id, string_agg(name, '|' ORDER BY genre_id) AS genre_names
    FROM (SELECT DISTINCT album_id, genre_id FROM credits JOIN artist_genre USING (artist_id))
    JOIN genres USING (genre_id)
    GROUP BY album_id
)
SELECT track_id, tracks.title AS track_title, duration_seconds, album_id,
       albums.title AS album_title, release_year,
       coalesce(artist_names, '') AS artist_names, coalesce(genre_names, '') AS genre_names,
       (SELECT count(*) FROM compilation_track WHERE track_id = tracks.track_id)
           AS compilation_count
FROM tracks
JOIN albums USING (album_id)
LEFT JOIN artist_lists USING (album_id)
LEFT JOIN genre_lists USING (album_id)
