-- uses: sales_periods
SELECT period_end, row_count, year(date)::INT AS year FROM sales_periods
