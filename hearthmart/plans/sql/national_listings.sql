-- uses: listing_rollups
SELECT * EXCLUDE (zip, year) FROM listing_rollups WHERE month IS NOT NULL
