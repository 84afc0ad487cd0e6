-- uses: sales_rows
SELECT zip, year,
       avg(median_sale_price) AS median_sale_price,
       avg(median_list_price) AS median_list_price,
       avg(median_ppsf) AS median_ppsf,
       coalesce(sum(homes_sold), 0) AS homes_sold,
       coalesce(sum(pending_sales), 0) AS pending_sales,
       coalesce(sum(new_listings), 0) AS new_listings,
       coalesce(sum(inventory), 0) AS inventory,
       avg(avg_sale_to_list) AS avg_sale_to_list
FROM sales_rows
GROUP BY zip, year
