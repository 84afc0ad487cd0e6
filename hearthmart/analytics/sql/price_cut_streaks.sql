-- uses: listing_rows
WITH soft AS (
    SELECT * FROM listing_rows
    QUALIFY pos = max(pos) OVER (PARTITION BY zip, month)
        AND active_listing_count > 0 AND 4 * price_reduced_count >= active_listing_count
),
starts AS (
    SELECT zip, month AS start_month FROM soft s
    WHERE NOT EXISTS (FROM soft b WHERE b.zip = s.zip AND b.month = s.month - INTERVAL 1 MONTH)
)
SELECT soft.zip, start_month, max(month) AS end_month, count(*)::INT AS month_count,
       sum(price_reduced_count) AS price_cuts
FROM soft ASOF JOIN starts ON soft.zip = starts.zip AND month >= start_month
GROUP BY soft.zip, start_month
HAVING count(*) >= 3
