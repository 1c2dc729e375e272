-- Tracks on a compilation that is dated before their album.
SELECT DISTINCT compilation_id, track_id, album_id, compilations.release_year AS compilation_year,
       albums.release_year AS album_year
FROM compilation_track
JOIN compilations USING (compilation_id)
JOIN tracks USING (track_id)
JOIN albums USING (album_id)
WHERE compilation_year < album_year
