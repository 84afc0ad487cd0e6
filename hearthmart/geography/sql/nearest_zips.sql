-- uses: zips_in_range
SELECT zip, row_number() OVER (PARTITION BY zip ORDER BY round(distance_km * 1000), neighbor_zip)::INT AS place,
       neighbor_zip, distance_km
FROM zips_in_range
QUALIFY place <= 5
