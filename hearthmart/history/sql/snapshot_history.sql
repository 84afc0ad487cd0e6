-- uses: sales_rows
WITH snapshots AS (
    SELECT DISTINCT (date_trunc('quarter', received_at) + INTERVAL 3 MONTH)::DATE AS valid_from FROM sales_rows
),
states AS (
    SELECT zip, year, valid_from, coalesce(sum(homes_sold), 0) AS sold, avg(median_sale_price) AS price
    FROM sales_rows JOIN snapshots ON received_at < valid_from
    GROUP BY ALL
),
versions AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY zip, year ORDER BY valid_from)
    QUALIFY printf('%.11e', sold) IS DISTINCT FROM printf('%.11e', lag(sold) OVER w)
         OR printf('%.11e', price) IS DISTINCT FROM printf('%.11e', lag(price) OVER w)
)
SELECT zip, year, valid_from, lead(valid_from) OVER (PARTITION BY zip, year ORDER BY valid_from) AS valid_to,
       sold AS homes_sold, price AS median_sale_price
FROM versions
