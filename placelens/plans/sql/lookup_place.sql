-- Whether each requested place has US posts.
WITH us AS (
    SELECT id, place.full_name AS place, text, created_at, collected_at,
           "user".id AS user_id,
           "user".followers_count AS followers_count,
           "user".statuses_count AS statuses_count,
           coalesce(list_transform(entities.urls, lambda u: u.expanded_url), []::VARCHAR[]) AS urls
    FROM posts
    WHERE geo IS NULL AND place.country = 'United States' AND place.full_name IS NOT NULL
)
SELECT r.request_id, r.city || ', ' || r.state AS place,
       coalesce((r.city || ', ' || r.state) IN (SELECT place FROM us), false) AS found
FROM profile_requests r
