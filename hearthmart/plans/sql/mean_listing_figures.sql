-- uses: listing_rows
SELECT zip, year, avg(COLUMNS(* EXCLUDE (zip, year, month, pos, file_id, received_at)))
FROM listing_rows
GROUP BY zip, year
