-- uses: monthly_index
SELECT zip, count(*) AS month_count, exp(regr_slope(y, t)) AS yearly_factor,
       exp(regr_intercept(y, t) + regr_slope(y, t) * max(t)) AS fitted_last
FROM (SELECT zip, ln(level) AS y, year(date) + (month(date) - 1) / 12 AS t FROM monthly_index)
GROUP BY zip
HAVING count(*) >= 12
