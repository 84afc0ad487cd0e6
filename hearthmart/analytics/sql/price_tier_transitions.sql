-- uses: positive_yearly_values
WITH tiers AS (
    SELECT zip, year,
           (1 + 5 * (row_number() OVER (PARTITION BY year ORDER BY value, zip) - 1)
                // count(*) OVER (PARTITION BY year))::INT AS tier
    FROM positive_yearly_values
)
SELECT b.year, a.tier AS from_tier, b.tier AS to_tier, count(*) AS zip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY b.year, a.tier) AS share
FROM tiers a JOIN tiers b ON a.zip = b.zip AND a.year + 1 = b.year
GROUP BY b.year, a.tier, b.tier
