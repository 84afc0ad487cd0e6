-- uses: home_values_long
SELECT zip, city, metro, county, date, zhvi_usd_dominated
FROM home_values_long
WHERE zip IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zip ORDER BY pos, date) = 1
