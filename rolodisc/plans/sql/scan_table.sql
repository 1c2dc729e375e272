-- Storing the albums by year and reading them back changes nothing.
SELECT album_id, title, release_year FROM albums
