-- Twenty most used tags over all US posts (exact counts).
WITH us AS (
    SELECT id, place.full_name AS place, text, created_at, collected_at,
           "user".id AS user_id,
           "user".followers_count AS followers_count,
           "user".statuses_count AS statuses_count,
           coalesce(list_transform(entities.urls, lambda u: u.expanded_url), []::VARCHAR[]) AS urls
    FROM posts
    WHERE geo IS NULL AND place.country = 'United States' AND place.full_name IS NOT NULL
),
tags AS (
    SELECT id, place, created_at, unnest(list_distinct(list_transform(
        list_filter(string_split(lower(regexp_replace(text, '[^\x00-\x7F]', '', 'g')), ' '), lambda x: starts_with(x, '#')),
        lambda x: x[2:]))) AS tag
    FROM us WHERE text IS NOT NULL
),
counts AS (SELECT tag AS item, count(*) AS posts FROM tags GROUP BY tag),
ranked AS (SELECT item, posts, row_number() OVER (ORDER BY posts DESC, item) AS rank FROM counts)
SELECT CAST(rank AS INTEGER) AS rank, item, posts FROM ranked WHERE rank <= 20
