-- Each author's home city for the posts that have neither a place nor coordinates.
WITH city_posts AS (
    SELECT "user".id AS user_id, place.full_name AS city, count(DISTINCT id) AS n
    FROM posts
    WHERE geo IS NULL AND place.country = 'United States' AND "user".id IS NOT NULL AND id IS NOT NULL
      AND length(place.full_name) > 4 AND substring(place.full_name, length(place.full_name) - 3, 1) = ','
    GROUP BY ALL
),
homes AS (SELECT * FROM city_posts QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, city) = 1),
totals AS (SELECT "user".id AS user_id, count(DISTINCT id) AS total FROM posts WHERE place.full_name IS NOT NULL GROUP BY ALL),
first_copies AS (SELECT * FROM posts WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at) = 1)
SELECT f.id, f."user".id AS user_id, h.city, h.n / t.total AS share
FROM first_copies f LEFT JOIN homes h ON h.user_id = f."user".id LEFT JOIN totals t ON t.user_id = h.user_id
WHERE f.geo IS NULL AND f.place.full_name IS NULL AND f."user".id IS NOT NULL
