-- Posts with exact coordinates.
SELECT id, place.full_name AS place, place.country AS country,
       geo.coordinates[1] AS lat, geo.coordinates[2] AS lon
FROM posts WHERE geo IS NOT NULL
