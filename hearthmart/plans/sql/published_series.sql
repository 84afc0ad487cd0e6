-- uses: stored_appraisals
SELECT * FROM stored_appraisals WHERE seriesid IN ('COUNT', 'MEAN', 'MEDIAN', 'P25', 'P75')
