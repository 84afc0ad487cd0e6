-- uses: listing_rows, sales_rows
WITH listing_versions AS (SELECT * EXCLUDE (pos, file_id, received_at), count(*) AS n FROM listing_rows GROUP BY ALL),
sales_versions AS (SELECT * EXCLUDE (received_at), count(*) AS n FROM sales_rows GROUP BY ALL),
feed_keys AS (
    SELECT 'listings' AS source, year, sum(n) AS n, count(*) AS versions
    FROM listing_versions GROUP BY zip, year, month
    UNION ALL
    SELECT 'zip_sales', year, sum(n), count(*) FROM sales_versions GROUP BY zip, year, period_end, property_type
)
SELECT source, year, sum(n)::BIGINT AS row_count, count(*) AS key_count, count(*) FILTER (n > 1) AS repeated_keys,
       count(*) FILTER (versions > 1) AS conflicting_keys, max(n)::BIGINT AS largest_key_rows
FROM feed_keys
GROUP BY source, year
