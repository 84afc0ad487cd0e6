-- uses: listing_rows, sales_rows
WITH reported AS (
    SELECT 'listings' AS source, zip, year, month FROM listing_rows
    UNION
    SELECT 'zip_sales', zip, year, month FROM sales_rows
),
due AS (
    SELECT source, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM reported
    GROUP BY source
)
SELECT source, zip, year, count(r.month)::INT AS months_present, count(*)::INT AS months_expected,
       string_agg(month(e.month), ',' ORDER BY e.month) FILTER (r.month IS NULL) AS missing_months
FROM (SELECT DISTINCT source, zip, year FROM reported)
JOIN (SELECT source, year(month)::INT AS year, month FROM due) e USING (source, year)
LEFT JOIN reported r USING (source, zip, year, month)
GROUP BY source, zip, year
HAVING missing_months IS NOT NULL
