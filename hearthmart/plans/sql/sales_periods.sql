-- uses: parsed_sales
SELECT period_end, count(*) AS row_count, period_date AS date FROM parsed_sales GROUP BY ALL
