-- uses: parsed_listings
SELECT month_date_yyyymm, count(*) AS row_count, month FROM parsed_listings GROUP BY ALL
