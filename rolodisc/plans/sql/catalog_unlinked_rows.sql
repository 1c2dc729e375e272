-- Rows that lack a link.
SELECT 'artist_without_genre' AS finding, artist_id AS entity_id
FROM artists ANTI JOIN artist_genre USING (artist_id)
UNION ALL
SELECT 'genre_without_artist', genre_id FROM genres ANTI JOIN artist_genre USING (genre_id)
UNION ALL
SELECT 'artist_without_album', artist_id FROM artists ANTI JOIN artist_album USING (artist_id)
UNION ALL
SELECT 'album_without_artist', album_id FROM albums ANTI JOIN artist_album USING (album_id)
UNION ALL
SELECT 'album_without_track', album_id FROM albums ANTI JOIN tracks USING (album_id)
UNION ALL
SELECT 'compilation_without_track', compilation_id
FROM compilations ANTI JOIN compilation_track USING (compilation_id)
