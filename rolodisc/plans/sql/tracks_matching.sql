-- Track titles with a Cyrillic prefix or a Latin substring, ignoring case.
SELECT title FROM tracks WHERE starts_with(lower(title), 'мой') OR contains(lower(title), 'my')
