-- uses: monthly_index
WITH peaks AS (SELECT *, max(level) OVER (PARTITION BY zip ORDER BY date) AS peak FROM monthly_index),
troughs AS (SELECT * FROM peaks QUALIFY row_number() OVER (PARTITION BY zip ORDER BY level / peak, date) = 1)
SELECT t.zip, t.level / peak AS trough_ratio, min(i.date) FILTER (i.level = peak) AS peak_date,
       CASE WHEN t.level < peak THEN t.date END AS trough_date,
       min(i.date) FILTER (i.date > t.date AND i.level >= peak) AS recovery_date
FROM troughs t LEFT JOIN monthly_index i ON i.zip = t.zip AND t.level < peak
GROUP BY t.zip, t.level, t.date, peak
