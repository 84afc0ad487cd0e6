SELECT pos, regionid, sizerank, regionname AS zip, regiontype, statename, state, city, metro, countyname AS county
FROM home_values
