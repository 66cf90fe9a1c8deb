-- Rows per place key and country, with key tests.
SELECT place.full_name AS full_name, place.country AS country, count(*) AS rows,
       coalesce(length(place.full_name) > 4 AND substring(place.full_name, length(place.full_name) - 3, 1) = ',', false) AS is_city,
       coalesce(regexp_matches(place.full_name, '[^\x00-\x7F]'), false) AS non_ascii
FROM posts WHERE place IS NOT NULL GROUP BY ALL
