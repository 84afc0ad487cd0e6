-- uses: house_price_table, zipcode_table
SELECT zip,
       CASE WHEN d.n IS NULL THEN 'missing'
            WHEN variants > 1 THEN 'conflicting'
            WHEN d.n > 1 THEN 'repeated'
            WHEN f.n IS NULL THEN 'unused' END AS problem,
       coalesce(f.n, 0) AS fact_rows, coalesce(d.n, 0) AS dimension_rows
FROM (SELECT zip, count(*) AS n FROM house_price_table GROUP BY zip) f
FULL JOIN (SELECT zip, count(*) AS n, count(DISTINCT z) AS variants FROM zipcode_table z GROUP BY zip) d USING (zip)
WHERE problem IS NOT NULL
