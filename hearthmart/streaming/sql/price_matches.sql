-- uses: sales_rows, parsed_listings
SELECT zip, month, s.n AS sale_rows, l.n AS listing_rows, s.price AS sale_price, l.price AS list_price,
       s.price / l.price AS price_ratio
FROM (SELECT zip, month, count(*) AS n, avg(median_sale_price) AS price
      FROM sales_rows WHERE median_sale_price > 0 GROUP BY ALL) s
JOIN (SELECT zip, month, count(*) AS n, avg(median_listing_price) AS price
      FROM parsed_listings WHERE median_listing_price > 0 GROUP BY ALL) l USING (zip, month)
