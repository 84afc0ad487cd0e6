-- uses: house_price_table
SELECT *
FROM (SELECT zip, year, VALUE_median_uad AS appraisal, median_sale_price_redfin AS sale,
             median_list_price_realtor AS listing, zhvi_usd_dominated_zillow AS "index"
      FROM house_price_table)
UNPIVOT (price FOR source IN (appraisal, sale, listing, "index"))
WHERE price > 0
