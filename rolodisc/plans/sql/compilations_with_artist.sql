-- Distinct titles of the compilations with a track by the featured artist.
SELECT DISTINCT title AS compilation_title
FROM compilations
WHERE compilation_id IN (
    SELECT compilation_id
    FROM artists
    JOIN artist_album USING (artist_id)
    JOIN tracks USING (album_id)
    JOIN compilation_track USING (track_id)
    WHERE lower(name) = 'зорвелла'
)
