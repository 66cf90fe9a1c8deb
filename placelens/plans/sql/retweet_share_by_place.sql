-- Posts, retweets and the retweet share per US place.
WITH us AS (
    SELECT place.full_name AS place, text
    FROM posts
    WHERE geo IS NULL AND place.country = 'United States' AND place.full_name IS NOT NULL
)
SELECT place, count(*) AS posts,
       count(*) FILTER (WHERE regexp_matches(text, '^RT @[A-Za-z0-9_]+:')) AS retweets,
       count(*) FILTER (WHERE regexp_matches(text, '^RT @[A-Za-z0-9_]+:')) / count(*) AS share
FROM us GROUP BY place
