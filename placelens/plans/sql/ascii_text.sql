-- Text without characters above U+007F, and lower-cased.
WITH us AS (
    SELECT id, place.full_name AS place, text, created_at, collected_at,
           "user".id AS user_id,
           "user".followers_count AS followers_count,
           "user".statuses_count AS statuses_count,
           coalesce(list_transform(entities.urls, lambda u: u.expanded_url), []::VARCHAR[]) AS urls
    FROM posts
    WHERE geo IS NULL AND place.country = 'United States' AND place.full_name IS NOT NULL
)
SELECT id, place, regexp_replace(text, '[^\x00-\x7F]', '', 'g') AS ascii_text,
       lower(regexp_replace(text, '[^\x00-\x7F]', '', 'g')) AS lower_text
FROM us
