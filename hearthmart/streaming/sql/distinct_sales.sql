-- uses: sales_rows
SELECT DISTINCT * EXCLUDE (year, month, received_at) FROM sales_rows
