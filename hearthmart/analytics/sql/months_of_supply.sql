-- uses: sales_rows
SELECT zip, year,
       last(inventory ORDER BY period_end) FILTER (inventory IS NOT NULL) AS closing_inventory,
       avg(homes_sold) AS monthly_sales,
       CASE WHEN monthly_sales > 0 THEN closing_inventory / monthly_sales END AS supply_months
FROM (
    SELECT * FROM sales_rows
    WHERE property_type = 'All Homes'
    QUALIFY row_number() OVER (
        PARTITION BY zip, period_end
        ORDER BY received_at DESC, homes_sold DESC NULLS LAST, inventory DESC NULLS LAST) = 1
)
GROUP BY zip, year
