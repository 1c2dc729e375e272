-- Each genre's distinct tracks on compilations, per year and over all years.
SELECT if(grouping(release_year), 'all', 'year') AS grain, genre_id, release_year,
       count(DISTINCT track_id) AS track_count
FROM compilations
JOIN compilation_track USING (compilation_id)
JOIN tracks USING (track_id)
JOIN artist_album USING (album_id)
JOIN artist_genre USING (artist_id)
GROUP BY genre_id, ROLLUP (release_year)
