-- Collector lines per reason, with the number of files holding such lines.
WITH r AS (
    SELECT file, CASE WHEN regexp_full_match(line, '[ \t\n\r\x0b\x0c]*') THEN 'empty'
                WHEN NOT json_valid(line) THEN 'malformed'
                WHEN json_type(line) <> 'OBJECT' THEN 'malformed'
                WHEN json_exists(line, '$.delete') OR json_exists(line, '$.limit') THEN 'notice'
                WHEN json_type(line, '$.id') = 'BIGINT'
                  OR (json_type(line, '$.id') = 'UBIGINT'
                      AND TRY_CAST(json_extract_string(line, '$.id') AS BIGINT) IS NOT NULL) THEN 'post'
                ELSE 'not_post' END AS reason
    FROM post_lines
)
SELECT reason, count(*) AS lines, count(DISTINCT file) AS files FROM r GROUP BY reason
