-- uses: stored_appraisals
SELECT tract, year, coalesce(sum(value), 0) AS appraisal_count
FROM stored_appraisals
WHERE purpose = 'Both' AND seriesid = 'COUNT' AND tract IS NOT NULL AND year IS NOT NULL
GROUP BY tract, year
