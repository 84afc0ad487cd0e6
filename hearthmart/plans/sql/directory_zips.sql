-- uses: us_directory
SELECT postal_code,
       CASE WHEN regexp_full_match(trim(postal_code, ' '), '[0-9]{1,18}')
            THEN try_cast(postal_code AS BIGINT) END AS zip
FROM us_directory
