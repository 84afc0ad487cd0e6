-- uses: source_prices
SELECT year, a.source AS source_a, b.source AS source_b, count(*) AS zip_count,
       median(a.price / b.price) AS median_ratio,
       CASE WHEN count(*) >= 3 AND count(DISTINCT a.price) > 1 AND count(DISTINCT b.price) > 1
            THEN corr(ln(a.price), ln(b.price)) END AS correlation
FROM source_prices a JOIN source_prices b USING (zip, year)
WHERE a.source < b.source
GROUP BY 1, 2, 3
