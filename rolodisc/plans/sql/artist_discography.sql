-- Every artist's albums, tracks, playing time, years and compilations.
WITH works AS (
    FROM (SELECT DISTINCT * FROM artist_album)
    JOIN albums USING (album_id)
    LEFT JOIN tracks USING (album_id)
),
reach AS (
    SELECT artist_id, count(DISTINCT compilation_id) AS compilations
    FROM works JOIN compilation_track USING (track_id)
    GROUP BY artist_id
)
SELECT artist_id, name, count(DISTINCT album_id) AS album_count, count(track_id) AS track_count,
       coalesce(sum(duration_seconds), 0)::BIGINT AS total_seconds,
       min(release_year) AS first_year, max(release_year) AS last_year,
       coalesce(max(compilations), 0) AS compilation_count
FROM artists LEFT JOIN works USING (artist_id) LEFT JOIN reach USING (artist_id)
GROUP BY artist_id, name
