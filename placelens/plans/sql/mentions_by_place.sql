-- Posts per place and mentioned account.
WITH us AS (
    SELECT id, place.full_name AS place, text, lang
    FROM posts
    WHERE geo IS NULL AND place.country = 'United States' AND place.full_name IS NOT NULL
),
m AS (
    SELECT place, unnest(list_distinct(list_transform(
        regexp_extract_all(lower(regexp_replace(text, '[^\x00-\x7F]', '', 'g')), '(^|[^a-z0-9_])@([a-z0-9_]+)', 2),
        lambda x: x))) AS item
    FROM us WHERE text IS NOT NULL
)
SELECT place, item, count(*) AS freq FROM m GROUP BY place, item
