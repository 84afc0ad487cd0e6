-- uses: tract_routes
SELECT r.tract AS tract_20, tract_10, r.zip, count(DISTINCT z.zip) AS reachable_zips
FROM tract_routes r
JOIN tract_map m ON m.geoid_tract_20 = r.tract
LEFT JOIN tract_zip z ON z.tract = m.geoid_tract_10
GROUP BY ALL
