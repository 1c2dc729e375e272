-- The longest track whose duration is known.
SELECT title, duration_seconds
FROM tracks
WHERE duration_seconds IS NOT NULL
QUALIFY row_number() OVER (ORDER BY duration_seconds DESC, track_id) = 1
