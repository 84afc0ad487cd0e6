-- uses: home_value_zip_year
SELECT zip, year, zhvi_usd_dominated AS value FROM home_value_zip_year WHERE zhvi_usd_dominated > 0
