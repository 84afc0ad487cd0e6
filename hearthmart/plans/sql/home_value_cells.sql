SELECT pos, regionname, column_name, value
FROM (SELECT pos, regionname, COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM home_values)
UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (pos, regionname))))
WHERE NOT isnan(value)
