-- uses: sales_rows, monthly_index
SELECT s.zip, period_end, property_type, median_sale_price, i.date AS index_date, i.level AS index_value,
       median_sale_price / i.level AS price_ratio
FROM sales_rows s ASOF LEFT JOIN monthly_index i ON s.zip = i.zip AND s.period_end >= i.date
WHERE median_sale_price > 0
