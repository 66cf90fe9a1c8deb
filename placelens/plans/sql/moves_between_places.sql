-- Changes of city between neighbouring posts of an author, per pair of cities.
WITH first_copies AS (
    SELECT * FROM posts WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at) = 1
),
used AS (
    SELECT id, created_at, "user".id AS author, place.full_name AS city
    FROM first_copies
    WHERE geo IS NULL AND place.country = 'United States' AND created_at IS NOT NULL AND "user".id IS NOT NULL
      AND length(place.full_name) > 4 AND substring(place.full_name, length(place.full_name) - 3, 1) = ','
),
steps AS (
    SELECT author, lag(city) OVER (PARTITION BY author ORDER BY created_at, id) AS from_place, city AS to_place FROM used
)
SELECT from_place, to_place, count(*) AS moves, count(DISTINCT author) AS authors
FROM steps WHERE from_place <> to_place GROUP BY from_place, to_place
