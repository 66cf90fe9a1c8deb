-- Key term occurrences per place, stop entries removed.
WITH us AS (
    SELECT id, place.full_name AS place, text, collected_at
    FROM posts
    WHERE geo IS NULL AND place.country = 'United States' AND place.full_name IS NOT NULL
),
stop_norm AS (
    SELECT DISTINCT replace(lower(regexp_replace(term, '^\s+|\s+$', '', 'g')), '''', '') AS term
    FROM stop_terms
),
stops AS (
    SELECT coalesce(list(term) FILTER (WHERE regexp_full_match(term, '[a-z0-9]+')), []::VARCHAR[]) AS words
    FROM stop_norm
),
cleaned AS (
    SELECT u.id, u.place, u.collected_at,
           regexp_replace(replace(regexp_replace(lower(regexp_replace(u.text, '[^\x00-\x7F]', '', 'g')),
                                                 'https?://[^ \t\r\n]*', '|', 'g'), '''', ''),
                          '[^a-z0-9 ]+', '|', 'g') AS t
    FROM us u WHERE u.text IS NOT NULL
),
chunked AS (
    SELECT c.id, c.place, c.collected_at,
           flatten(list_transform(string_split(c.t, '|'), lambda seg:
               list_filter(list_transform(
                   string_split(array_to_string(list_transform(
                       list_filter(string_split(seg, ' '), lambda x: x <> ''),
                       lambda w: CASE WHEN list_contains(s.words, w) THEN '|' ELSE w END), ' '), '|'),
                   lambda ch: trim(ch)), lambda ch: ch <> ''))) AS chunks
    FROM cleaned c, stops s
),
itemised AS (
    SELECT id, place, collected_at,
           list_transform(list_distinct(list_filter(chunks, lambda ch: contains(ch, ' '))),
               lambda x: struct_pack(item := x, freq := CAST(len(list_filter(chunks, lambda y: y = x)) AS BIGINT)))
           AS phrases,
           flatten(list_transform(chunks, lambda ch: string_split(ch, ' '))) AS words
    FROM chunked
),
post_items AS (
    SELECT id, place, collected_at, unnest(list_concat(phrases, list_filter(
               list_transform(list_distinct(words), lambda x: struct_pack(
                   item := x, freq := CAST(len(list_filter(words, lambda y: y = x)) AS BIGINT))),
               lambda r: r.freq >= 3)), recursive := true)
    FROM itemised
),
keywords AS (
    SELECT place, item, CAST(sum(freq) AS BIGINT) AS freq
    FROM post_items WHERE item NOT IN (SELECT term FROM stop_norm WHERE term <> '')
    GROUP BY place, item
),
ranked AS (
    SELECT place, item, freq, row_number() OVER (PARTITION BY place ORDER BY freq DESC, item) AS rank
    FROM keywords
)
SELECT place, item, freq FROM keywords
