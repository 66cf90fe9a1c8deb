-- City places with posts but no census rows, and census places without posts.
WITH us AS (
    SELECT id, place.full_name AS place, text, created_at, collected_at,
           "user".id AS user_id,
           "user".followers_count AS followers_count,
           "user".statuses_count AS statuses_count,
           coalesce(list_transform(entities.urls, lambda u: u.expanded_url), []::VARCHAR[]) AS urls
    FROM posts
    WHERE geo IS NULL AND place.country = 'United States' AND place.full_name IS NOT NULL
),
tracts AS (SELECT DISTINCT ON (tract_id) * FROM census_tracts),
city AS (
    SELECT place,
           CAST(sum(CASE WHEN income IS NOT NULL THEN income * households END) AS DOUBLE)
             / nullif(sum(CASE WHEN income IS NOT NULL THEN households END), 0) AS income,
           CAST(sum(pop) AS BIGINT) AS pop
    FROM tracts GROUP BY place
),
state AS (
    SELECT right(place, 2) AS state,
           CAST(sum(CASE WHEN income IS NOT NULL THEN income * households END) AS DOUBLE)
             / nullif(sum(CASE WHEN income IS NOT NULL THEN households END), 0) AS income,
           CAST(sum(pop) AS BIGINT) AS pop
    FROM tracts WHERE length(place) > 4 AND substring(place, length(place) - 3, 1) = ',' GROUP BY right(place, 2)
),
post_cities AS (SELECT place, count(*) AS posts FROM us WHERE length(place) > 4 AND substring(place, length(place) - 3, 1) = ',' GROUP BY place)
SELECT place, 'posts_only' AS side, posts, CAST(NULL AS BIGINT) AS pop
FROM post_cities WHERE place NOT IN (SELECT place FROM city)
UNION ALL
SELECT place, 'census_only' AS side, CAST(NULL AS BIGINT) AS posts, pop
FROM city WHERE place NOT IN (SELECT place FROM us)
