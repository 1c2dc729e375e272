-- Tracks of three and a half minutes or more.
SELECT title FROM tracks WHERE duration_seconds >= 210
