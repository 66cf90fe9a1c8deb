-- Every city look-up with metrics, census values and top domain labels.
WITH us AS (
    SELECT id, place.full_name AS place, text,
           "user".followers_count AS followers_count,
           "user".statuses_count AS statuses_count,
           coalesce(list_transform(entities.urls, lambda u: u.expanded_url), []::VARCHAR[]) AS urls
    FROM posts
    WHERE geo IS NULL AND place.country = 'United States' AND place.full_name IS NOT NULL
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
tracts AS (SELECT DISTINCT ON (tract_id) * FROM census_tracts),
city AS (
    SELECT place,
           CAST(sum(CASE WHEN income IS NOT NULL THEN income * households END) AS DOUBLE)
             / nullif(sum(CASE WHEN income IS NOT NULL THEN households END), 0) AS income,
           CAST(sum(pop) AS BIGINT) AS pop
    FROM tracts GROUP BY place
),
profiles AS (
    SELECT r.request_id, r.city || ', ' || r.state AS place, pm.avg_grade, city.income, city.pop,
           pm.avg_followers, pm.avg_statuses, pm.avg_tweet_length, labels.labels AS top_domains
    FROM profile_requests r
    LEFT JOIN pm ON pm.place = r.city || ', ' || r.state
    LEFT JOIN city ON city.place = r.city || ', ' || r.state
    LEFT JOIN labels ON labels.place = r.city || ', ' || r.state
)
SELECT * FROM profiles
