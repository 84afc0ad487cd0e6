-- uses: zip_neighbors, zip_geography
WITH RECURSIVE reached(zip, seed_zip, hops) USING KEY (zip) AS (
    SELECT zip, zip, 0 FROM zip_geography WHERE metro IS NOT NULL
    UNION ALL
    SELECT neighbor, min(seed_zip), min(hops) + 1
    FROM reached JOIN zip_neighbors USING (zip)
    WHERE neighbor NOT IN (SELECT zip FROM recurring.reached)
    GROUP BY neighbor
)
SELECT z.zip, g.metro, seed_zip, hops
FROM (SELECT DISTINCT zip FROM tract_zip WHERE zip IS NOT NULL) z
LEFT JOIN reached r ON r.zip = z.zip
LEFT JOIN zip_geography g ON g.zip = seed_zip
