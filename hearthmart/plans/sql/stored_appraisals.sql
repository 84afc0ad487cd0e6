SELECT seriesid, purpose, tract, year, if(isnan(value), NULL, value) AS value FROM appraisals
