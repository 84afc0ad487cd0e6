-- uses: stored_appraisals
SELECT tract, year, avg(value) AS median_value
FROM stored_appraisals
WHERE purpose = 'Both' AND seriesid = 'MEDIAN' AND tract IS NOT NULL AND year IS NOT NULL
GROUP BY tract, year
