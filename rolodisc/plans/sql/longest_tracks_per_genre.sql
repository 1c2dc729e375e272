-- The ten longest tracks of every genre.
WITH tagged AS (
    SELECT DISTINCT genre_id, track_id, title, duration_seconds
    FROM tracks JOIN artist_album USING (album_id) JOIN artist_genre USING (artist_id)
    WHERE duration_seconds IS NOT NULL
)
SELECT genre_id,
       row_number() OVER (PARTITION BY genre_id ORDER BY duration_seconds DESC, track_id)::INT
           AS place,
       track_id, title, duration_seconds
FROM tagged
QUALIFY place <= 10
