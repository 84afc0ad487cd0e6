-- uses: stored_appraisals
SELECT tract, year,
       sum(value) FILTER (seriesid = 'COUNT') AS VALUE_count,
       avg(value) FILTER (seriesid = 'MEAN') AS VALUE_mean,
       avg(value) FILTER (seriesid = 'MEDIAN') AS VALUE_median,
       avg(value) FILTER (seriesid = 'P25') AS VALUE_p25,
       avg(value) FILTER (seriesid = 'P75') AS VALUE_p75
FROM stored_appraisals
WHERE purpose = 'Both' AND tract IS NOT NULL AND year IS NOT NULL
GROUP BY tract, year
HAVING VALUE_count IS NOT NULL
