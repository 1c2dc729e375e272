-- How much each word of the track titles is used.
SELECT word, count(DISTINCT track_id) AS track_count, count(DISTINCT album_id) AS album_count,
       count(*) AS occurrences
FROM (SELECT *, unnest(regexp_extract_all(lower(title), '[\p{L}\p{N}]+')) AS word FROM tracks)
GROUP BY word
