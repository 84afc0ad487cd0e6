-- uses: sales_rows
WITH labelled AS (
    SELECT *, coalesce(nullif(lower(trim(property_type, ' ')), ''), 'unknown') AS kind FROM sales_rows
),
latest AS (
    SELECT *, CASE kind WHEN 'all homes' THEN 1 WHEN 'unknown' THEN 3 ELSE 2 END AS choice,
           if(median_sale_price > 0 AND homes_sold > 0, homes_sold, NULL) AS weight
    FROM labelled
    QUALIFY row_number() OVER (
        PARTITION BY zip, month, kind
        ORDER BY received_at DESC, period_end DESC, median_sale_price DESC, median_list_price DESC, median_ppsf DESC,
                 homes_sold DESC, pending_sales DESC, new_listings DESC, inventory DESC, avg_sale_to_list DESC) = 1
)
SELECT zip, year, count(DISTINCT month) AS periods, sum(homes_sold) AS homes_sold, sum(new_listings) AS new_listings,
       sum(inventory) / count(DISTINCT month) FILTER (inventory IS NOT NULL) AS mean_inventory,
       sum(weight * median_sale_price) / sum(weight) AS weighted_price
FROM (SELECT * FROM latest QUALIFY choice = min(choice) OVER (PARTITION BY zip, month))
GROUP BY zip, year
