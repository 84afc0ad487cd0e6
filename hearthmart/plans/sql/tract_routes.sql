SELECT m.geoid_tract_20 AS tract, m.geoid_tract_10 AS tract_10, z.pos IS NOT NULL AS in_tract_zip, z.zip
FROM (SELECT * FROM tract_map QUALIFY pos = min(pos) OVER (PARTITION BY geoid_tract_20)) m
LEFT JOIN (SELECT * FROM tract_zip QUALIFY pos = min(pos) OVER (PARTITION BY tract)) z
       ON z.tract = m.geoid_tract_10
WHERE m.geoid_tract_20 IS NOT NULL
