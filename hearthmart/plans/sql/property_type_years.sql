-- uses: sales_rows
SELECT property_type, year, coalesce(sum(homes_sold), 0) AS homes_sold, avg(median_sale_price) AS median_sale_price
FROM sales_rows
WHERE property_type IS NOT NULL
GROUP BY property_type, year
