-- uses: sales_rows, zip_neighbors
WITH RECURSIVE own AS MATERIALIZED (
    SELECT zip, year, avg(median_sale_price) AS own_price FROM sales_rows WHERE median_sale_price > 0 GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a.*, neighbor FROM own a JOIN zip_neighbors USING (zip) JOIN own b ON b.zip = neighbor AND b.year = a.year
),
steps AS (
    SELECT zip, year, 0 AS step, 0::BIGINT AS neighbors, own_price AS price FROM own
    UNION ALL
    SELECT l.zip, l.year, step + 1, count(*), (own_price + avg(price)) / 2
    FROM links l JOIN steps s ON s.zip = neighbor AND s.year = l.year
    WHERE step < 50
    GROUP BY l.zip, l.year, step, own_price
)
SELECT zip, year, own_price, coalesce(neighbors, 0) AS neighbor_count, coalesce(price, own_price) AS smoothed_price
FROM own LEFT JOIN (SELECT * FROM steps WHERE step = 50) USING (zip, year)
