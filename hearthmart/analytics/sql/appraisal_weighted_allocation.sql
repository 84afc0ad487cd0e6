-- uses: disclosed_appraisals
WITH land AS (
    SELECT *, land_area / sum(land_area) OVER (PARTITION BY geoid_tract_20) AS share
    FROM tract_map
    WHERE geoid_tract_10 IS NOT NULL AND land_area > 0
),
homes AS (
    SELECT *, res_ratio / sum(res_ratio) OVER (PARTITION BY tract) AS share
    FROM tract_zip
    WHERE zip IS NOT NULL AND res_ratio > 0 AND NOT isnan(res_ratio)
),
paths AS (
    SELECT zip, year, seriesid, value, land.share * homes.share AS weight
    FROM disclosed_appraisals a JOIN land ON a.tract = geoid_tract_20 JOIN homes ON homes.tract = geoid_tract_10
    WHERE purpose = 'Both' AND year IS NOT NULL
)
SELECT zip, year, sum(weight * value) FILTER (seriesid = 'COUNT') AS appraisal_count,
       sum(weight * value) FILTER (seriesid = 'MEAN') / sum(weight) FILTER (seriesid = 'MEAN') AS mean_value
FROM paths
GROUP BY zip, year
HAVING appraisal_count IS NOT NULL
