-- Collection lag per UTC collection day.
WITH d AS (
    SELECT DATE '1970-01-01' + CAST(floor(epoch_us(collected_at) / 86400000000) AS INTEGER) AS collected_date,
           epoch_us(collected_at) - epoch_us(created_at) AS lag
    FROM posts WHERE id IS NOT NULL AND created_at IS NOT NULL
)
SELECT collected_date, count(*) AS rows,
       count(*) FILTER (WHERE lag > 3600000000) AS late_rows,
       count(*) FILTER (WHERE lag > 86400000000) AS very_late_rows,
       CAST(floor(max(lag) / 1000000) AS BIGINT) AS max_lag_seconds
FROM d GROUP BY collected_date
