-- uses: stored_directory
SELECT * FROM stored_directory WHERE country_code = 'US'
