-- Artist names without an inner space.
SELECT name FROM artists WHERE regexp_full_match(name, ' *[^ ]* *')
