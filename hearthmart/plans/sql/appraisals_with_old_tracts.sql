-- uses: stored_appraisals, tract_routes
SELECT a.tract, seriesid, purpose, year, value, r.tract AS geoid_tract_20, r.tract_10 AS geoid_tract_10
FROM stored_appraisals a LEFT JOIN tract_routes r ON a.tract = r.tract
