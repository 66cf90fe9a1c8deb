-- Normalised stop entries.
SELECT DISTINCT term, regexp_full_match(term, '[a-z0-9]+') AS single_word
FROM (SELECT replace(lower(regexp_replace(term, '^\s+|\s+$', '', 'g')), '''', '') AS term FROM stop_terms)
WHERE term <> ''
