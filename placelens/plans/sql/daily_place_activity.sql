-- Posts, distinct authors and linked posts per place and UTC day of writing.
WITH us AS (
    SELECT id, place.full_name AS place, text, created_at, collected_at,
           "user".id AS user_id,
           "user".followers_count AS followers_count,
           "user".statuses_count AS statuses_count,
           coalesce(list_transform(entities.urls, lambda u: u.expanded_url), []::VARCHAR[]) AS urls
    FROM posts
    WHERE geo IS NULL AND place.country = 'United States' AND place.full_name IS NOT NULL
)
SELECT place, DATE '1970-01-01' + CAST(floor(epoch_us(created_at) / 86400000000) AS INTEGER) AS day,
       count(*) AS posts, count(DISTINCT user_id) AS authors,
       count(*) FILTER (WHERE len(urls) > 0) AS linked
FROM us WHERE created_at IS NOT NULL GROUP BY ALL
