-- Typed post rows of the collector lines that are posts.
WITH r AS (
    SELECT file, CAST(line_no AS BIGINT) AS line_no, line, CASE WHEN regexp_full_match(line, '[ \t\n\r\x0b\x0c]*') THEN 'empty'
                WHEN NOT json_valid(line) THEN 'malformed'
                WHEN json_type(line) <> 'OBJECT' THEN 'malformed'
                WHEN json_exists(line, '$.delete') OR json_exists(line, '$.limit') THEN 'notice'
                WHEN json_type(line, '$.id') = 'BIGINT'
                  OR (json_type(line, '$.id') = 'UBIGINT'
                      AND TRY_CAST(json_extract_string(line, '$.id') AS BIGINT) IS NOT NULL) THEN 'post'
                ELSE 'not_post' END AS reason
    FROM post_lines
),
parsed AS (
    SELECT file, line_no, reason,
           CAST(json_extract_string(line, '$.id') AS BIGINT) AS id,
           try_strptime(json_extract_string(line, '$.created_at'), '%a %b %d %H:%M:%S %z %Y') AS created_at,
           json_extract_string(line, '$.text') AS text,
           coalesce(json_type(line, '$.geo') <> 'NULL', false) AS has_geo,
           json_extract_string(line, '$.place.full_name') AS place_full_name,
           json_extract_string(line, '$.place.country') AS place_country,
           CASE WHEN json_type(line, '$.user.followers_count') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(line, '$.user.followers_count') AS BIGINT)
                WHEN json_type(line, '$.user.followers_count') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(line, '$.user.followers_count'), '-?[0-9]+')
                THEN TRY_CAST(json_extract_string(line, '$.user.followers_count') AS BIGINT) END AS followers_count,
           CASE WHEN json_type(line, '$.user.statuses_count') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(line, '$.user.statuses_count') AS BIGINT)
                WHEN json_type(line, '$.user.statuses_count') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(line, '$.user.statuses_count'), '-?[0-9]+')
                THEN TRY_CAST(json_extract_string(line, '$.user.statuses_count') AS BIGINT) END AS statuses_count,
           CASE WHEN json_type(line, '$.entities.urls') = 'ARRAY'
                THEN list_transform(json_extract(line, '$.entities.urls[*]'),
                                    lambda u: json_extract_string(u, '$.expanded_url'))
                ELSE []::VARCHAR[] END AS urls
    FROM r WHERE reason = 'post'
)
SELECT file, line_no, id, timezone('UTC', created_at) AS created_at, text, has_geo, place_full_name, place_country,
       followers_count, statuses_count, urls
FROM parsed
