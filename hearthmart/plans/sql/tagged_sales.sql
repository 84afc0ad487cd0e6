-- uses: sales_zip_year
SELECT zip, year, COLUMNS(* EXCLUDE (zip, year)) AS "\0_redfin" FROM sales_zip_year
