-- uses: parsed_listings
SELECT pos, postal_code, month_date_yyyymm, zip, month FROM parsed_listings
