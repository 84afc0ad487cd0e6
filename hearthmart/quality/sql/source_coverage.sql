-- uses: house_price_table
SELECT year, VALUE_count_uad IS NOT NULL AS has_appraisals, homes_sold_redfin IS NOT NULL AS has_sales,
       active_list_count_realtor IS NOT NULL AS has_listings,
       zhvi_usd_dominated_zillow IS NOT NULL AS has_home_value, count(*) AS zip_count
FROM house_price_table
GROUP BY ALL
