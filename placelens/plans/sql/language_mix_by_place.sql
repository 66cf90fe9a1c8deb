-- Posts per place and language, with their share of the place.
WITH us AS (
    SELECT id, place.full_name AS place, text, lang
    FROM posts
    WHERE geo IS NULL AND place.country = 'United States' AND place.full_name IS NOT NULL
)
SELECT place, lang, count(*) AS posts,
       count(*) / sum(count(*)) OVER (PARTITION BY place) AS share
FROM us GROUP BY place, lang
