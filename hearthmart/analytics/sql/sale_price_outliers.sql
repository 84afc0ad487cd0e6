-- uses: sales_rows
WITH centred AS (
    SELECT *, median(median_sale_price) OVER (PARTITION BY zip, year, property_type) AS group_median
    FROM sales_rows
    WHERE median_sale_price IS NOT NULL
)
SELECT zip, period_end, property_type, median_sale_price, group_median,
       median(abs(median_sale_price - group_median)) OVER w AS group_mad
FROM centred
WINDOW w AS (PARTITION BY zip, year, property_type)
QUALIFY count(*) OVER w >= 8 AND group_mad > 0 AND abs(median_sale_price - group_median) > 6 * group_mad
