SELECT pos, regionname, city, metro, countyname, if(isnan(COLUMNS('^d_.*')), NULL, COLUMNS('^d_.*')) FROM home_values
