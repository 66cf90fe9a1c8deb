-- Household-weighted income and population per census place.
WITH tracts AS (SELECT DISTINCT ON (tract_id) * FROM census_tracts),
city AS (
    SELECT place,
           CAST(sum(CASE WHEN income IS NOT NULL THEN income * households END) AS DOUBLE)
             / nullif(sum(CASE WHEN income IS NOT NULL THEN households END), 0) AS income,
           CAST(sum(pop) AS BIGINT) AS pop
    FROM tracts GROUP BY place
),
state AS (
    SELECT right(place, 2) AS state,
           CAST(sum(CASE WHEN income IS NOT NULL THEN income * households END) AS DOUBLE)
             / nullif(sum(CASE WHEN income IS NOT NULL THEN households END), 0) AS income,
           CAST(sum(pop) AS BIGINT) AS pop
    FROM tracts WHERE length(place) > 4 AND substring(place, length(place) - 3, 1) = ',' GROUP BY right(place, 2)
)
SELECT place, income, pop FROM city
