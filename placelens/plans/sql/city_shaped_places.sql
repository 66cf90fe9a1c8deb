-- City test and state code per US place.
WITH us AS (
    SELECT id, place.full_name AS place, text, created_at, collected_at,
           "user".id AS user_id,
           "user".followers_count AS followers_count,
           "user".statuses_count AS statuses_count,
           coalesce(list_transform(entities.urls, lambda u: u.expanded_url), []::VARCHAR[]) AS urls
    FROM posts
    WHERE geo IS NULL AND place.country = 'United States' AND place.full_name IS NOT NULL
)
SELECT place, coalesce(length(place) > 4 AND substring(place, length(place) - 3, 1) = ',', false) AS is_city,
       CASE WHEN length(place) > 4 AND substring(place, length(place) - 3, 1) = ',' THEN right(place, 2) END AS state, count(*) AS posts
FROM us GROUP BY place
