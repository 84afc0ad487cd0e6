-- uses: stored_sales
SELECT *,
       CASE WHEN regexp_full_match(trim(split_part(region, ': ', 2), ' '), '[0-9]{1,18}')
            THEN try_cast(split_part(region, ': ', 2) AS BIGINT) END AS zip,
       CASE WHEN regexp_full_match(period_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND period_end >= '0001'
            THEN try_cast(period_end AS DATE) END AS period_date
FROM stored_sales
