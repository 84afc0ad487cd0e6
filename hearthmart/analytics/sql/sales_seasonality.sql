-- uses: sales_rows, zip_states
WITH state_months AS (
    SELECT state, year, month, sum(homes_sold) AS sold
    FROM sales_rows JOIN zip_states USING (zip)
    WHERE property_type = 'All Homes' AND homes_sold > 0
    GROUP BY ALL
),
state_years AS (SELECT state, year, sum(sold) AS yearly FROM state_months GROUP BY ALL HAVING count(*) = 12)
SELECT state, month(month)::INT AS month_of_year, avg(12 * sold / yearly) AS seasonal_index, count(*) AS year_count
FROM state_months JOIN state_years USING (state, year)
GROUP BY ALL
