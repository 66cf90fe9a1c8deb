-- Tagged posts per hour of writing, and those collected after a post written two hours past that hour's end.
WITH ordered AS (
    SELECT *, epoch_us(created_at) // 3600000000 AS hour_no,
           max(epoch_us(created_at)) OVER (ORDER BY epoch_us(collected_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM posts WHERE created_at IS NOT NULL
)
SELECT timezone('UTC', to_timestamp(hour_no * 3600)) AS hour_start, count(*) AS posts,
       count(*) FILTER (newest_before >= (hour_no + 3) * 3600000000) AS dropped
FROM ordered
WHERE geo IS NULL AND place.country = 'United States' AND place.full_name IS NOT NULL
  AND len(list_filter(string_split(regexp_replace(text, '[^\x00-\x7F]', '', 'g'), ' '), lambda x: starts_with(x, '#'))) > 0
GROUP BY hour_no
