-- Ids stored more than once.
SELECT id, count(*) AS copies,
       count(DISTINCT (created_at, collected_at, lang, text, geo, place, "user", entities)) AS versions,
       timezone('UTC', min(collected_at)) AS first_collected, timezone('UTC', max(collected_at)) AS last_collected
FROM posts WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
