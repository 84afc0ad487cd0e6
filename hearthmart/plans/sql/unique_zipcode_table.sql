-- uses: zipcode_table
SELECT *, count(*) OVER (PARTITION BY zip) AS entries
FROM zipcode_table
QUALIFY row_number() OVER (
    PARTITION BY zip
    ORDER BY coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false) DESC,
             (state IS NULL)::INT + (city IS NULL)::INT,
             coalesce(accuracy, 0) DESC, state NULLS FIRST, city NULLS FIRST, latitude NULLS FIRST,
             longitude NULLS FIRST, accuracy NULLS FIRST) = 1
