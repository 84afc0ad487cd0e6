-- uses: monthly_index, zip_geography
WITH levels AS (
    SELECT metro, zip, i.date, level FROM monthly_index i JOIN zip_geography USING (zip) WHERE metro IS NOT NULL
),
calendar AS (
    SELECT metro, last_day(unnest(generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH))) AS date
    FROM levels
    GROUP BY metro
),
links AS (
    SELECT b.metro, b.date, count(*) AS zips, sum(b.level) / sum(a.level) AS link
    FROM levels a JOIN levels b ON a.zip = b.zip AND b.date = last_day(a.date + 1)
    GROUP BY ALL
)
SELECT metro, date, coalesce(zips, 0) AS matched_zips,
       100 * product(coalesce(link, 1)) OVER (PARTITION BY metro ORDER BY date) AS index_level
FROM calendar LEFT JOIN links USING (metro, date)
