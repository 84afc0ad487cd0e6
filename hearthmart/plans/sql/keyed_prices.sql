-- uses: sales_rows, listing_rows
SELECT 'zip_sales' AS source, zip, year, median_sale_price AS price FROM sales_rows
UNION ALL
SELECT 'listings', zip, year, median_listing_price FROM listing_rows
