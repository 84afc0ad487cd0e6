-- uses: sales_rows
SELECT * EXCLUDE (year, month), count(*) OVER (PARTITION BY zip, period_end, property_type) AS versions
FROM sales_rows
QUALIFY row_number() OVER (
    PARTITION BY zip, period_end, property_type
    ORDER BY received_at DESC, median_sale_price DESC, median_list_price DESC, median_ppsf DESC, homes_sold DESC,
             pending_sales DESC, new_listings DESC, inventory DESC, avg_sale_to_list DESC) = 1
