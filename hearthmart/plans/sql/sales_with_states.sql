-- uses: sales_zip_year, zip_states
SELECT * FROM sales_zip_year LEFT JOIN zip_states USING (zip)
