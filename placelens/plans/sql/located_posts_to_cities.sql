-- The nearest city of every located post without one, by comparing it with all posts in cities.
WITH located AS (
    SELECT id, place.full_name AS place, place.country AS country, geo.coordinates[1] AS lat, geo.coordinates[2] AS lon
    FROM posts
    WHERE geo.coordinates[1] BETWEEN -90 AND 90 AND geo.coordinates[2] BETWEEN -180 AND 180
),
sorted_out AS (
    SELECT *, coalesce(country = 'United States' AND length(place) > 4 AND substring(place, length(place) - 3, 1) = ',', false) AS in_city
    FROM located WHERE coalesce(country, 'United States') = 'United States'
),
cities AS (SELECT DISTINCT place AS city, lat, lon FROM sorted_out WHERE in_city),
spots AS (SELECT DISTINCT lat, lon FROM sorted_out WHERE NOT in_city),
distances AS (
    SELECT s.lat, s.lon, city,
           2 * 6371 * asin(least(1, sqrt(pow(sin(radians(s.lat - c.lat) / 2), 2)
               + cos(radians(s.lat)) * cos(radians(c.lat)) * pow(sin(radians(s.lon - c.lon) / 2), 2)))) AS distance_km
    FROM spots s, cities c
),
nearest AS (
    SELECT * FROM distances QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY distance_km, city) = 1
)
SELECT id, place, city, right(city, 2) AS state, distance_km
FROM sorted_out LEFT JOIN nearest USING (lat, lon) WHERE NOT in_city
