-- uses: disclosed_appraisals
SELECT * FROM disclosed_appraisals WHERE purpose = 'Both' AND seriesid = 'COUNT' AND year IS NOT NULL
