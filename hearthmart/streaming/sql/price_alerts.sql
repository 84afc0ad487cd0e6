-- uses: parsed_listings
WITH prices AS (
    SELECT zip, month, arg_max(median_listing_price, pos) AS price
    FROM parsed_listings
    WHERE median_listing_price > 0
    GROUP BY zip, month
)
SELECT b.zip, b.month, b.price, a.price AS previous_price, if(b.price > a.price, 'up', 'down') AS direction
FROM prices a JOIN prices b ON a.zip = b.zip AND a.month + INTERVAL 1 MONTH = b.month
WHERE 10 * abs(b.price - a.price) >= a.price
