-- The number of tracks on albums of 2019 and 2020.
SELECT count(*) AS total_tracks_2019_2020
FROM tracks
WHERE album_id IN (SELECT album_id FROM albums WHERE release_year IN (2019, 2020))
