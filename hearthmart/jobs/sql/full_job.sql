-- uses: appraisal_zip_year, house_price_table, zipcode_table
WITH table_rows AS (
    SELECT ['snapshot', 'bucket'] AS destinations, 'zip_uad_table' AS table_name, zip,
           2 AS other_cells, list_value(*COLUMNS(* EXCLUDE (zip, year))) AS doubles
    FROM appraisal_zip_year
    UNION ALL
    SELECT ['snapshot', 'warehouse'], 'house_price_table', zip, 2, list_value(*COLUMNS(* EXCLUDE (zip, year)))
    FROM house_price_table
    UNION ALL
    SELECT destinations, 'zipcode_table', zip, 1 + list_count([city, state, metro, county]),
           [latitude, longitude, accuracy]
    FROM (SELECT ['snapshot', 'bucket'] AS destinations, * FROM zipcode_table
          UNION ALL
          SELECT DISTINCT ['warehouse'], * FROM zipcode_table)
),
places(destination, table_name) AS (
    VALUES ('snapshot', 'zip_uad_table'), ('snapshot', 'house_price_table'), ('snapshot', 'zipcode_table'),
           ('bucket', 'zip_uad_table'), ('bucket', 'zipcode_table'),
           ('warehouse', 'house_price_table'), ('warehouse', 'zipcode_table')
)
SELECT destination, table_name, count(zip) AS row_count, count(DISTINCT zip) AS zip_count,
       coalesce(sum(other_cells + list_count(doubles)), 0)::BIGINT AS filled_cells,
       coalesce(sum(list_sum(doubles)), 0) AS value_sum
FROM places
LEFT JOIN (SELECT unnest(destinations) AS destination, * FROM table_rows) USING (destination, table_name)
GROUP BY destination, table_name
