-- uses: stored_directory
SELECT DISTINCT * FROM stored_directory
