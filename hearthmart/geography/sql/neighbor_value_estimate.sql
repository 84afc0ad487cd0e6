-- uses: zips_in_range, positive_yearly_values
SELECT r.zip, v.year, count(*) AS donor_count,
       sum(v.value / greatest(distance_km, 1) ** 2) / sum(1 / greatest(distance_km, 1) ** 2) AS estimated_value
FROM zips_in_range r
JOIN positive_yearly_values v ON v.zip = neighbor_zip
ANTI JOIN positive_yearly_values own ON own.zip = r.zip AND own.year = v.year
GROUP BY r.zip, v.year
