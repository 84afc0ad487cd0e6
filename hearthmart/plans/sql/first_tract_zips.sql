SELECT pos, tract, zip, if(isnan(res_ratio), NULL, res_ratio) AS res_ratio
FROM tract_zip
QUALIFY pos = min(pos) OVER (PARTITION BY tract)
