-- uses: parsed_sales
SELECT date_trunc('week', received_at)::DATE AS week_start, count(*) AS row_count,
       count(*) FILTER (delay IS NULL) AS unusable_rows, count(*) FILTER (delay > 31) AS late_rows,
       max(delay)::INT AS max_delay_days
FROM (SELECT *, CASE WHEN zip IS NOT NULL THEN received_at::DATE - period_date END AS delay FROM parsed_sales)
GROUP BY week_start
