-- uses: listing_rollups
SELECT * EXCLUDE (month) FROM listing_rollups WHERE month IS NULL
