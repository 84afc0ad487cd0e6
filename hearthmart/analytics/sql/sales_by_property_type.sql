-- uses: sales_rows
SELECT zip, year,
       coalesce(nullif(translate(trim(property_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                       ''), 'unknown') AS property_type,
       count(*) AS row_count, coalesce(sum(s.homes_sold), 0) AS homes_sold, avg(median_sale_price) AS mean_price,
       sum(median_sale_price * s.homes_sold) FILTER (median_sale_price > 0 AND s.homes_sold > 0)
           / sum(s.homes_sold) FILTER (median_sale_price > 0 AND s.homes_sold > 0) AS weighted_price
FROM sales_rows s
GROUP BY 1, 2, 3
