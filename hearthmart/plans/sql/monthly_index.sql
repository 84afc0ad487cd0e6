-- uses: home_values_long
SELECT zip, date, avg(zhvi_usd_dominated) AS level
FROM home_values_long
WHERE zip IS NOT NULL AND zhvi_usd_dominated > 0
GROUP BY zip, date
