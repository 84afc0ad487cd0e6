-- uses: positive_yearly_values, zip_neighbors
WITH deviations AS (
    SELECT *, ln(value) - avg(ln(value)) OVER (PARTITION BY year) AS d FROM positive_yearly_values
),
spreads AS (
    SELECT year, count(*) AS zip_count, CASE WHEN count(DISTINCT value) > 1 THEN avg(d * d) END AS spread
    FROM deviations
    GROUP BY year
),
pairs AS (
    SELECT a.year, count(*) AS n, avg(a.d * b.d) AS product
    FROM deviations a JOIN zip_neighbors USING (zip) JOIN deviations b ON b.zip = neighbor AND b.year = a.year
    WHERE a.zip < b.zip
    GROUP BY a.year
)
SELECT year, zip_count, coalesce(n, 0) AS pair_count, product / spread AS morans_i
FROM spreads LEFT JOIN pairs USING (year)
