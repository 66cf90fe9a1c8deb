-- Clean typed public suffix rules.
WITH t AS (SELECT line_no, regexp_replace(rule, '^\s+|\s+$', '', 'g') AS r FROM domain_suffixes)
SELECT CAST(line_no AS INTEGER) AS line_no,
       CASE WHEN starts_with(r, '!') THEN 'exception' WHEN starts_with(r, '*.') THEN 'wildcard' ELSE 'plain' END AS kind,
       lower(regexp_replace(r, '^(!|\*\.)', '')) AS suffix,
       CAST(len(string_split(regexp_replace(r, '^(!|\*\.)', ''), '.')) AS INTEGER) AS labels
FROM t WHERE r <> '' AND NOT starts_with(r, '//')
