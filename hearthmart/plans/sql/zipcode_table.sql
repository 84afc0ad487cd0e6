-- uses: us_postal_codes, zip_geography
SELECT p.*, g.metro, g.county FROM us_postal_codes p LEFT JOIN zip_geography g USING (zip)
