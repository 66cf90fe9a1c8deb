-- First collected copy of every post id.
SELECT id, timezone('UTC', created_at) AS created_at, timezone('UTC', collected_at) AS collected_at, place.full_name AS place, place.country AS country,
       "user".followers_count AS followers_count, "user".statuses_count AS statuses_count, text
FROM posts WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY collected_at) = 1
