-- uses: stored_appraisals, tract_routes
SELECT tract, seriesid, purpose, year, value, zip
FROM stored_appraisals JOIN tract_routes USING (tract)
WHERE zip IS NOT NULL
