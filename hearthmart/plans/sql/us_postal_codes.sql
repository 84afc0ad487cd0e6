-- uses: us_directory
SELECT try_cast(postal_code AS BIGINT) AS zip, place_name AS city, admin_code1 AS state, latitude, longitude, accuracy
FROM us_directory
WHERE regexp_full_match(trim(postal_code, ' '), '[0-9]{1,18}')
