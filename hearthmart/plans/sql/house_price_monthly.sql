-- uses: sales_rows, listing_rows, home_values_long
SELECT *
FROM (SELECT zip, month, avg(median_sale_price) AS sale_price, coalesce(sum(homes_sold), 0) AS homes_sold
      FROM sales_rows GROUP BY ALL)
FULL JOIN (SELECT zip, month, avg(median_listing_price) AS list_price,
                  coalesce(sum(active_listing_count), 0) AS active_listings
           FROM listing_rows GROUP BY ALL) USING (zip, month)
FULL JOIN (SELECT zip, date_trunc('month', date)::DATE AS month, avg(zhvi_usd_dominated) AS home_value
           FROM home_values_long WHERE zip IS NOT NULL GROUP BY ALL) USING (zip, month)
