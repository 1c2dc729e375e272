-- Compilations released from 2018 to 2020.
SELECT title FROM compilations WHERE release_year BETWEEN 2018 AND 2020
