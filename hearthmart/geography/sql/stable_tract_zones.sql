WITH RECURSIVE tracts AS (
    SELECT {'census': 2010, 'id': geoid_tract_10} AS t FROM tract_map WHERE geoid_tract_10 IS NOT NULL
    UNION
    SELECT {'census': 2020, 'id': geoid_tract_20} FROM tract_map WHERE geoid_tract_20 IS NOT NULL
),
shared_land AS (
    SELECT {'census': 2010, 'id': geoid_tract_10} AS a, {'census': 2020, 'id': geoid_tract_20} AS b
    FROM tract_map
    WHERE geoid_tract_10 IS NOT NULL AND geoid_tract_20 IS NOT NULL AND land_area > 0
),
links AS (SELECT a, b FROM shared_land UNION SELECT b, a FROM shared_land),
connected AS (
    SELECT t, t AS other FROM tracts
    UNION
    SELECT t, b FROM connected JOIN links ON a = other
)
SELECT t.census AS census_year, t.id AS tract, min(other).census AS zone_year, min(other).id AS zone_tract,
       count(*) AS zone_size
FROM connected
GROUP BY t
