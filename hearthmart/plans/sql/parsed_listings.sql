-- uses: stored_listings
SELECT *,
       pos = max(pos) OVER (PARTITION BY file_id) AS is_last,
       CASE WHEN regexp_full_match(trim(postal_code, ' '), '[0-9]{1,18}')
            THEN try_cast(postal_code AS BIGINT) END AS zip,
       CASE WHEN regexp_full_match(month_date_yyyymm, '[0-9]{6}') AND month_date_yyyymm >= '0001'
            THEN try_cast(month_date_yyyymm[1:4] || '-' || month_date_yyyymm[5:6] || '-01' AS DATE) END AS month
FROM stored_listings
