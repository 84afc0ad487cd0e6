-- uses: parsed_sales
SELECT region, count(*) AS row_count, zip FROM parsed_sales GROUP BY ALL
