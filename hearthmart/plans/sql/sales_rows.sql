-- uses: parsed_sales
SELECT zip, period_date AS period_end, year(period_date)::INT AS year,
       date_trunc('month', period_date)::DATE AS month, * EXCLUDE (zip, region, period_end, period_date)
FROM parsed_sales
WHERE zip IS NOT NULL AND period_date IS NOT NULL
