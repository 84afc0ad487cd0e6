-- uses: parsed_listings
SELECT * EXCLUDE (is_last, zip, month) FROM parsed_listings WHERE NOT is_last
