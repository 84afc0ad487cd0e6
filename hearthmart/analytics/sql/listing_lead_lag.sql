-- uses: listing_rows, monthly_index, zip_geography
WITH latest AS (
    SELECT * FROM listing_rows QUALIFY row_number() OVER (PARTITION BY zip, month ORDER BY pos DESC) = 1
),
signals AS (
    SELECT zip, month, 'pending_ratio' AS signal, pending_ratio AS value FROM latest
    UNION ALL
    SELECT zip, month, 'median_days_on_market', median_days_on_market FROM latest
),
growths AS (
    SELECT b.zip, b.date, ln(b.level / a.level) AS growth
    FROM monthly_index a JOIN monthly_index b ON a.zip = b.zip AND b.date = last_day(a.date + 1)
),
pairs AS (
    SELECT metro, signal, date_diff('month', month, g.date)::INT AS lead_months, value, growth
    FROM signals JOIN growths g USING (zip) JOIN zip_geography USING (zip)
    WHERE metro IS NOT NULL AND value IS NOT NULL
)
SELECT metro, signal, lead_months, count(*) AS pair_count,
       if(count(*) > 2 AND min(value) < max(value) AND max(growth) - min(growth) > 1e-14, corr(value, growth), NULL)
           AS correlation
FROM pairs
WHERE lead_months BETWEEN 0 AND 12
GROUP BY metro, signal, lead_months
