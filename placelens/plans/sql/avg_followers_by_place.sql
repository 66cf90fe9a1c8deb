-- Per-place avg_followers.
WITH us AS (
    SELECT id, place.full_name AS place, text, created_at, collected_at,
           "user".id AS user_id,
           "user".followers_count AS followers_count,
           "user".statuses_count AS statuses_count,
           coalesce(list_transform(entities.urls, lambda u: u.expanded_url), []::VARCHAR[]) AS urls
    FROM posts
    WHERE geo IS NULL AND place.country = 'United States' AND place.full_name IS NOT NULL
),
lt AS (SELECT *, lower(regexp_replace(text, '[^\x00-\x7F]', '', 'g')) AS t FROM us),
parts AS (
    SELECT *,
           CAST(greatest(len(regexp_extract_all(t, '[.!?]+(?:[ \t\r\n]|$)')), 1) AS BIGINT) AS s,
           regexp_extract_all(regexp_replace(t, '[^a-z0-9 \t\r\n]', '', 'g'), '[a-z0-9]+') AS words
    FROM lt
),
counted AS (
    SELECT *, CAST(len(words) AS BIGINT) AS w,
           CAST(coalesce(list_sum(list_transform(words, lambda x: greatest(
               len(regexp_extract_all(x, '[aeiouy]+'))
               - CASE WHEN regexp_matches(x, '[^aeiouyl]e$') THEN 1 ELSE 0 END, 1))), 0) AS BIGINT) AS y
    FROM parts
),
graded AS (
    SELECT *,
           CASE WHEN w > 0 THEN CAST(floor((39 * w * w + 1180 * y * s - 1554 * s * w) / (10.0 * s * w)) AS BIGINT) END AS grade_tenths,
           length(regexp_replace(text, '[^\x00-\x7F]', '', 'g')) AS text_length
    FROM counted
),
pm AS (
    SELECT place,
           sum(grade_tenths) / (10.0 * nullif(count(grade_tenths), 0)) AS avg_grade,
           avg(text_length) AS avg_tweet_length,
           avg(followers_count) AS avg_followers,
           avg(statuses_count) AS avg_statuses
    FROM graded GROUP BY place
)
SELECT place, avg_followers FROM pm
