-- Tracks that are on no compilation.
SELECT title AS track_title FROM tracks ANTI JOIN compilation_track USING (track_id)
