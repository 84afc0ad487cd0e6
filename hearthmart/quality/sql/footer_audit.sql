-- uses: parsed_listings
SELECT file_id,
       max(pos) AS dropped_pos,
       max(month_date_yyyymm) FILTER (is_last) AS dropped_month,
       count(*) FILTER (NOT is_last) AS kept_rows,
       bool_or(is_last AND zip IS NOT NULL AND month IS NOT NULL) AS data_lost,
       count(*) FILTER (NOT is_last AND (zip IS NULL OR month IS NULL)) AS kept_non_data
FROM parsed_listings
GROUP BY file_id
