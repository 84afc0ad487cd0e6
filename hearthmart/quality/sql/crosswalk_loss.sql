-- uses: appraisal_counts, tract_routes
SELECT year,
       CASE WHEN a.tract IS NULL THEN 'no_tract'
            WHEN r.tract IS NULL THEN 'not_in_tract_map'
            WHEN tract_10 IS NULL THEN 'null_tract_10'
            WHEN NOT in_tract_zip THEN 'not_in_tract_zip'
            WHEN zip IS NULL THEN 'null_zip'
            ELSE 'mapped' END AS outcome,
       count(*) AS row_count, count(DISTINCT a.tract) AS tract_count, sum(value) AS appraisal_count
FROM appraisal_counts a LEFT JOIN tract_routes r ON a.tract = r.tract
GROUP BY ALL
