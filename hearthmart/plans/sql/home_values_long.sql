-- uses: home_value_cells
SELECT pos, strptime(column_name, 'd_%Y_%m_%d')::DATE AS date, h.regionname AS zip, city, metro,
       countyname AS county, value AS zhvi_usd_dominated
FROM home_value_cells JOIN home_values h USING (pos)
