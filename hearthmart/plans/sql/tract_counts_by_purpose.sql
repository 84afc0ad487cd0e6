-- uses: disclosed_appraisals
WITH counts AS (
    SELECT purpose, tract, year, sum(value) AS n
    FROM disclosed_appraisals
    WHERE seriesid = 'COUNT' AND tract IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
)
SELECT *
FROM (SELECT tract, year, n AS both_count FROM counts WHERE purpose = 'Both')
LEFT JOIN (SELECT tract, year, n AS purchase_count FROM counts WHERE purpose = 'Purchase') USING (tract, year)
LEFT JOIN (SELECT tract, year, n AS refinance_count FROM counts WHERE purpose = 'Refinance') USING (tract, year)
