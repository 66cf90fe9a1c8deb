-- Per place and UTC day, the ten hashtags with the largest rise over their previous seven days.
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
daily AS (
SELECT place, DATE '1970-01-01' + CAST(floor(epoch_us(created_at) / 86400000000) AS INTEGER) AS day,
       tag AS item, count(*) AS posts
FROM tags WHERE created_at IS NOT NULL GROUP BY ALL
),
scored AS (
    SELECT place, day, item, posts,
           coalesce(sum(posts) OVER (PARTITION BY place, item ORDER BY CAST(day - DATE '1970-01-01' AS BIGINT)
                                     RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) / 7.0 AS baseline
    FROM daily
),
lifted AS (SELECT *, posts - baseline AS lift FROM scored WHERE posts - baseline > 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY place, day ORDER BY lift DESC, item) AS rank FROM lifted)
SELECT place, day, CAST(rank AS INTEGER) AS rank, item, posts, baseline, lift FROM ranked WHERE rank <= 10
