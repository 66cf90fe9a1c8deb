-- Census places whose names are like those of cities without census rows, by comparing all pairs of a state.
WITH named AS (
    SELECT place, right(place, 2) AS state,
           trim(regexp_replace(lower(regexp_replace(left(place, length(place) - 4), '[^\x00-\x7F]', '', 'g')), '\s+', ' ', 'g')) AS name, side
    FROM (
        SELECT DISTINCT place.full_name AS place, 'posts' AS side FROM posts
        WHERE geo IS NULL AND place.country = 'United States' AND place.full_name NOT IN (SELECT place FROM census_tracts)
        UNION ALL SELECT DISTINCT place, 'census' FROM census_tracts
    )
    WHERE length(place) > 4 AND substring(place, length(place) - 3, 1) = ','
),
pairs AS (
    SELECT p.place, c.place AS partner, 1 - levenshtein(p.name, c.name) / greatest(length(p.name), length(c.name)) AS score
    FROM named p JOIN named c USING (state)
    WHERE p.side = 'posts' AND c.side = 'census' AND p.name <> '' AND c.name <> ''
)
SELECT place, partner, CAST(row_number() OVER (PARTITION BY place ORDER BY score DESC, partner) AS INTEGER) AS rank, score
FROM pairs WHERE score >= 0.75
