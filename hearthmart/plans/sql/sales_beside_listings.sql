-- uses: tagged_sales, listings_zip_year
SELECT *
FROM tagged_sales
FULL JOIN (SELECT zip, year, COLUMNS(* EXCLUDE (zip, year)) AS "\0_realtor" FROM listings_zip_year) USING (zip, year)
