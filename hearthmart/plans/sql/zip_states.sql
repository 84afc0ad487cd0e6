-- uses: us_postal_codes
SELECT zip, min(state) AS state FROM us_postal_codes WHERE state IS NOT NULL GROUP BY zip
