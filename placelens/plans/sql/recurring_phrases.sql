-- Phrases that three or more posts share, from all runs of words in every chunk of text.
WITH stop_norm AS (
    SELECT DISTINCT replace(lower(regexp_replace(term, '^\s+|\s+$', '', 'g')), '''', '') AS term
    FROM stop_terms
),
chunks AS (
    SELECT id, place, list_filter(string_split(chunk, ' '), lambda w: w <> '') AS words
    FROM (
        SELECT id, place.full_name AS place, unnest(string_split(
                   regexp_replace(replace(regexp_replace(lower(regexp_replace(text, '[^\x00-\x7F]', '', 'g')),
                                                         'https?://[^ \t\r\n]*', '|', 'g'), '''', ''), '[^a-z0-9 ]+', '|', 'g'), '|')) AS chunk
        FROM posts
        WHERE geo IS NULL AND place.country = 'United States' AND place.full_name IS NOT NULL AND id IS NOT NULL AND text IS NOT NULL
    )
),
starts AS (SELECT id, place, words, unnest(range(1, len(words))) AS first FROM chunks),
runs AS (SELECT id, place, words[first:last] AS run FROM (SELECT *, unnest(range(first + 1, len(words) + 1)) AS last FROM starts)),
phrases AS (
    SELECT array_to_string(run, ' ') AS phrase, CAST(len(run) AS INTEGER) AS words, count(DISTINCT id) AS posts, count(DISTINCT place) AS places
    FROM runs
    WHERE run[1] NOT IN (SELECT term FROM stop_norm) AND run[-1] NOT IN (SELECT term FROM stop_norm)
    GROUP BY ALL HAVING count(DISTINCT id) >= 3
),
kept AS (SELECT * FROM phrases WHERE phrase NOT IN (SELECT term FROM stop_norm))
SELECT * FROM kept k
WHERE NOT EXISTS (SELECT 1 FROM kept l WHERE l.posts = k.posts AND l.words > k.words AND contains(' ' || l.phrase || ' ', ' ' || k.phrase || ' '))
