-- uses: positive_yearly_values, zip_states
SELECT state, row_number() OVER (PARTITION BY state ORDER BY b.value / a.value DESC, zip)::INT AS place, zip,
       a.value AS start_value, b.value AS end_value, b.value / a.value AS growth_ratio
FROM positive_yearly_values a JOIN positive_yearly_values b USING (zip) JOIN zip_states USING (zip)
WHERE a.year = 2017 AND b.year = 2022
QUALIFY place <= 10
