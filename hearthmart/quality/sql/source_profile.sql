-- uses: stored_listings, stored_sales
SELECT source, date_trunc('month', received_at)::DATE AS delivery_month, column_name, count(*) AS row_count,
       count(*) - count(value) AS missing_count, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value
FROM (
    SELECT 'listings' AS source, received_at, column_name, value
    FROM stored_listings UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (pos, file_id, month_date_yyyymm, postal_code, received_at))))
    UNION ALL
    SELECT 'zip_sales', received_at, column_name, value
    FROM stored_sales UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (region, period_end, property_type, received_at))))
)
GROUP BY ALL
