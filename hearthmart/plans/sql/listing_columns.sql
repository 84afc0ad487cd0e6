-- uses: stored_listings
SELECT * EXCLUDE (pos, file_id, received_at) FROM stored_listings
