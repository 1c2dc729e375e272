-- Track titles that hold one of two whole words, ignoring case.
SELECT title
FROM tracks
WHERE regexp_matches(lower(title), '(^|[^\p{L}\p{N}])(мой|my)([^\p{L}\p{N}]|$)')
