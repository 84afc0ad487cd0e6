-- uses: parsed_listings, parsed_sales, directory_zips
SELECT source, column_name, raw_value, count(*) AS row_count
FROM (
    SELECT 'listings' AS source, 'postal_code' AS column_name, postal_code AS raw_value
    FROM parsed_listings WHERE NOT is_last AND zip IS NULL
    UNION ALL
    SELECT 'listings', 'month_date_yyyymm', month_date_yyyymm
    FROM parsed_listings WHERE NOT is_last AND month IS NULL AND month_date_yyyymm IS NOT NULL
    UNION ALL
    SELECT 'zip_sales', 'region', region FROM parsed_sales WHERE zip IS NULL
    UNION ALL
    SELECT 'zip_sales', 'period_end', period_end FROM parsed_sales WHERE period_date IS NULL AND period_end IS NOT NULL
    UNION ALL
    SELECT 'postal_codes', 'postal_code', postal_code FROM directory_zips WHERE zip IS NULL
)
GROUP BY ALL
