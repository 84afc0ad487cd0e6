-- uses: sales_rows
SELECT zip, year, sum(total) AS total_sold, sum(detail) AS detail_sold, sum(total + detail) AS pooled_sold,
       count(*) AS periods, count(*) FILTER (abs(total - detail) > 0.5) AS mismatched_periods
FROM (
    SELECT zip, year, period_end,
           coalesce(sum(homes_sold) FILTER (property_type = 'All Homes'), 0) AS total,
           coalesce(sum(homes_sold) FILTER (property_type IS DISTINCT FROM 'All Homes'), 0) AS detail
    FROM sales_rows
    GROUP BY zip, year, period_end
)
GROUP BY zip, year
