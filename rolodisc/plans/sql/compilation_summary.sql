-- Every compilation's tracks, playing time, artists and genres.
WITH held AS (
    SELECT DISTINCT compilation_id, track_id, duration_seconds, album_id
    FROM compilation_track JOIN tracks USING (track_id)
),
variety AS (
    SELECT compilation_id, count(DISTINCT artist_id) AS artists, count(DISTINCT genre_id) AS genres
    FROM held JOIN artist_album USING (album_id) LEFT JOIN artist_genre USING (artist_id)
    GROUP BY compilation_id
)
SELECT compilation_id, title, count(track_id) AS track_count,
       count(track_id) - count(duration_seconds) AS untimed_count,
       coalesce(sum(duration_seconds), 0)::BIGINT AS total_seconds,
       coalesce(max(artists), 0) AS artist_count, coalesce(max(genres), 0) AS genre_count
FROM compilations LEFT JOIN held USING (compilation_id) LEFT JOIN variety USING (compilation_id)
GROUP BY compilation_id, title
