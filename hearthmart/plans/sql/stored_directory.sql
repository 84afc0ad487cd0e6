SELECT * REPLACE (if(isnan(latitude), NULL, latitude) AS latitude,
                  if(isnan(longitude), NULL, longitude) AS longitude,
                  if(isnan(accuracy), NULL, accuracy) AS accuracy)
FROM postal_codes
