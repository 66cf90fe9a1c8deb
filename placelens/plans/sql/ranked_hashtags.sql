-- Every hashtag ranked within its place.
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
)
SELECT place, item, freq, CAST(row_number() OVER (PARTITION BY place ORDER BY freq DESC, item) AS INTEGER) AS rank
FROM (SELECT place, tag AS item, count(*) AS freq FROM tags GROUP BY place, tag)
