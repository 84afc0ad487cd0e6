-- uses: appraisals_with_zips
SELECT zip, year,
       coalesce(sum(value) FILTER (seriesid = 'COUNT' AND purpose = 'Purchase'), 0) AS purchase_count,
       coalesce(sum(value) FILTER (seriesid = 'COUNT' AND purpose = 'Refinance'), 0) AS refinance_count,
       CASE WHEN purchase_count + refinance_count > 0
            THEN refinance_count / (purchase_count + refinance_count) END AS refinance_share,
       avg(value) FILTER (seriesid = 'MEDIAN' AND purpose = 'Purchase') AS purchase_median,
       avg(value) FILTER (seriesid = 'MEDIAN' AND purpose = 'Refinance') AS refinance_median
FROM appraisals_with_zips
WHERE purpose IN ('Purchase', 'Refinance') AND year IS NOT NULL AND value IS NOT NULL
GROUP BY zip, year
HAVING bool_or(seriesid = 'COUNT')
