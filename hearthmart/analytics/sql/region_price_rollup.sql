-- uses: house_price_table, zipcode_table
WITH placed AS (
    SELECT *, unnest(['nation', 'state', 'metro', 'county']) AS level,
           unnest(['US', state, metro, state || '/' || county]) AS region
    FROM house_price_table
    LEFT JOIN (SELECT zip, metro, county, min(state) AS state FROM zipcode_table GROUP BY ALL) USING (zip)
)
SELECT level, region, year, count(DISTINCT zip) AS zip_count, sum(homes_sold_redfin) AS homes_sold,
       avg(median_sale_price_redfin) AS mean_sale_price, median(zhvi_usd_dominated_zillow) AS median_home_value
FROM placed
WHERE region IS NOT NULL
GROUP BY ALL
