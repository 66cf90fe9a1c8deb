-- The whole batch job's result: metrics and the three packed lists per US place.
WITH us AS (
    SELECT id, place.full_name AS place, text, created_at, collected_at,
           "user".id AS user_id,
           "user".followers_count AS followers_count,
           "user".statuses_count AS statuses_count,
           coalesce(list_transform(entities.urls, lambda u: u.expanded_url), []::VARCHAR[]) AS urls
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
),
hosts AS (
    SELECT id, place,
           regexp_extract(regexp_replace(regexp_replace(lower(urls[1]), '^[a-z][a-z0-9+.-]*://', ''),
                                         '^[^/?#]*@', ''), '^([^/?#:]*)', 1) AS host
    FROM us WHERE len(urls) > 0 AND urls[1] IS NOT NULL
),
rules AS (
    SELECT DISTINCT lower(regexp_replace(r, '^(!|\*\.)', '')) AS suffix,
           CASE WHEN starts_with(r, '!') THEN 'exception'
                WHEN starts_with(r, '*.') THEN 'wildcard' ELSE 'plain' END AS kind
    FROM (SELECT regexp_replace(rule, '^\s+|\s+$', '', 'g') AS r FROM domain_suffixes)
    WHERE r <> '' AND NOT starts_with(r, '//')
),
distinct_hosts AS (SELECT DISTINCT host, string_split(host, '.') AS labels FROM hosts WHERE host <> ''),
endings AS (
    SELECT host, len(labels) AS n, k, array_to_string(labels[len(labels) - k + 1:len(labels)], '.') AS ending
    FROM (SELECT host, labels, unnest(range(1, len(labels) + 1)) AS k FROM distinct_hosts)
),
candidates AS (
    SELECT e.host,
           CASE WHEN r.kind = 'wildcard' THEN e.k + 1 ELSE e.k END * 2
             + CASE WHEN r.kind = 'exception' THEN 1 ELSE 0 END AS score,
           CASE r.kind WHEN 'exception' THEN e.k - 1 WHEN 'wildcard' THEN e.k + 1 ELSE e.k END AS s
    FROM endings e JOIN rules r ON r.suffix = e.ending
    WHERE r.kind <> 'wildcard' OR e.n > e.k
),
best AS (SELECT host, arg_max(s, score) AS s FROM candidates GROUP BY host),
host_domain AS (
    SELECT d.host,
           CASE WHEN regexp_full_match(d.host, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+') OR NOT contains(d.host, '.')
                THEN d.host
                WHEN len(d.labels) - coalesce(b.s, 1) >= 1 THEN d.labels[len(d.labels) - coalesce(b.s, 1)]
           END AS domain
    FROM distinct_hosts d LEFT JOIN best b USING (host)
),
post_domain AS (
    SELECT h.id, h.place, hd.domain FROM hosts h JOIN host_domain hd USING (host)
    WHERE hd.domain IS NOT NULL
),
dcounts AS (SELECT place, domain AS item, count(*) AS freq FROM post_domain GROUP BY place, domain),
dranked AS (
    SELECT place, item, freq, row_number() OVER (PARTITION BY place ORDER BY freq DESC, item) AS rank
    FROM dcounts
),
labels AS (
    SELECT place, list(item || ' -- ' || CAST(freq AS VARCHAR) ORDER BY rank) AS labels
    FROM dranked WHERE rank <= 10 GROUP BY place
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
),
tags AS (
    SELECT id, place, created_at, unnest(list_distinct(list_transform(
        list_filter(string_split(lower(regexp_replace(text, '[^\x00-\x7F]', '', 'g')), ' '), lambda x: starts_with(x, '#')),
        lambda x: x[2:]))) AS tag
    FROM us WHERE text IS NOT NULL
),
tag_counts AS (SELECT place, tag AS item, count(*) AS freq FROM tags GROUP BY place, tag),
places AS (SELECT DISTINCT place FROM us),
kw_packed AS (SELECT place, list(item ORDER BY freq DESC, item) AS l, list(freq ORDER BY freq DESC, item) AS f
              FROM keywords GROUP BY place),
tag_packed AS (SELECT place, list(item ORDER BY freq DESC, item) AS l, list(freq ORDER BY freq DESC, item) AS f
               FROM tag_counts GROUP BY place),
dom_packed AS (SELECT place, list(item ORDER BY freq DESC, item) AS l, list(freq ORDER BY freq DESC, item) AS f
               FROM dcounts GROUP BY place)
SELECT p.place, pm.avg_grade, pm.avg_tweet_length, pm.avg_followers, pm.avg_statuses,
       coalesce(k.l, ['']) AS wordlist, coalesce(k.f, [CAST(0 AS BIGINT)]) AS keyword_freqs,
       coalesce(t.l, ['']) AS hashlist, coalesce(t.f, [CAST(0 AS BIGINT)]) AS hashtag_freqs,
       d.l AS domainlist, d.f AS domain_freqs
FROM places p
JOIN pm USING (place)
LEFT JOIN kw_packed k USING (place)
LEFT JOIN tag_packed t USING (place)
LEFT JOIN dom_packed d USING (place)
