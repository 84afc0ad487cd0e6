-- uses: stored_appraisals
SELECT * FROM stored_appraisals WHERE value IS NOT NULL
