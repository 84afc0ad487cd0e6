-- uses: home_values_long
SELECT zip, year(date)::INT AS year, avg(zhvi_usd_dominated) AS zhvi_usd_dominated
FROM home_values_long
WHERE zip IS NOT NULL
GROUP BY ALL
