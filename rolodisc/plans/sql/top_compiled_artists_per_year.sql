-- Per year, the artists in the first ten places by number of compilations.
WITH counts AS (
    SELECT release_year, artist_id, name, count(DISTINCT compilation_id) AS compilation_count
    FROM compilations
    JOIN compilation_track USING (compilation_id)
    JOIN tracks USING (track_id)
    JOIN artist_album USING (album_id)
    JOIN artists USING (artist_id)
    GROUP BY ALL
)
SELECT release_year,
       rank() OVER (PARTITION BY release_year ORDER BY compilation_count DESC)::INT AS place,
       artist_id, name, compilation_count
FROM counts
QUALIFY place <= 10
