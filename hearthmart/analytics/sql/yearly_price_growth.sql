-- uses: source_prices
WITH ratios AS (
    SELECT a.zip, a.year, a.source, a.price / b.price AS ratio
    FROM source_prices a JOIN source_prices b ON a.zip = b.zip AND a.source = b.source AND a.year = b.year + 1
)
SELECT zip, year,
       max(ratio) FILTER (source = 'appraisal') AS appraisal_ratio, max(ratio) FILTER (source = 'sale') AS sale_ratio,
       max(ratio) FILTER (source = 'listing') AS listing_ratio, max(ratio) FILTER (source = 'index') AS index_ratio
FROM house_price_table LEFT JOIN ratios USING (zip, year)
GROUP BY zip, year
