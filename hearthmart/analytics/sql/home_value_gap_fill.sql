-- uses: monthly_index
WITH calendar AS (
    SELECT zip, last_day(unnest(generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH))) AS date
    FROM monthly_index
    GROUP BY zip
)
SELECT c.zip, c.date,
       CASE WHEN a.date = c.date THEN a.level
            ELSE a.level + (b.level - a.level) * date_diff('month', a.date, c.date) / date_diff('month', a.date, b.date)
       END AS home_value,
       a.date != c.date AS is_filled
FROM calendar c
ASOF JOIN monthly_index a ON a.zip = c.zip AND c.date >= a.date
ASOF JOIN monthly_index b ON b.zip = c.zip AND c.date <= b.date
