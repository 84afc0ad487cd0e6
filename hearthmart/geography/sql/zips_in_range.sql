-- uses: us_postal_codes
WITH points AS (
    SELECT zip, latitude, longitude
    FROM us_postal_codes
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    QUALIFY row_number() OVER (PARTITION BY zip ORDER BY latitude, longitude) = 1
)
SELECT a.zip, b.zip AS neighbor_zip,
       2 * 6371 * asin(least(1, sqrt(
           sin(radians(b.latitude - a.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
       ))) AS distance_km
FROM points a JOIN points b ON a.zip != b.zip AND b.latitude BETWEEN a.latitude - 0.25 AND a.latitude + 0.25
WHERE distance_km <= 25
