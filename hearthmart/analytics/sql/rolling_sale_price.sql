-- uses: sales_rows
WITH kept AS (SELECT * FROM sales_rows WHERE property_type = 'All Homes' AND median_sale_price > 0 AND homes_sold > 0)
SELECT m.zip, m.month, sum(homes_sold) AS homes_sold_12m,
       sum(homes_sold * median_sale_price) / sum(homes_sold) AS price_12m,
       count(DISTINCT k.month)::INT AS months_present
FROM (SELECT DISTINCT zip, month FROM kept) m
JOIN kept k ON k.zip = m.zip AND date_diff('month', k.month, m.month) BETWEEN 0 AND 11
GROUP BY m.zip, m.month
