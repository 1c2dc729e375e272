-- The first track by descending duration, where an unknown duration comes first.
SELECT title, duration_seconds
FROM tracks
QUALIFY row_number() OVER (ORDER BY duration_seconds DESC NULLS FIRST, track_id) = 1
