-- uses: parsed_listings
SELECT zip, year(month)::INT AS year, month, * EXCLUDE (zip, month, postal_code, month_date_yyyymm, is_last)
FROM parsed_listings
WHERE NOT is_last AND zip IS NOT NULL AND month IS NOT NULL
