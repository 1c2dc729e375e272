-- Exporting the tracks as CSV and importing them changes nothing.
SELECT track_id, title, duration_seconds, album_id FROM tracks
