-- uses: listings_zip_year, zip_geography
WITH ranks AS (
    SELECT zip, year, metro,
           rank() OVER (PARTITION BY metro, year ORDER BY median_DOM)::INT AS speed_rank,
           rank() OVER (PARTITION BY metro, year ORDER BY pending_list_count / active_list_count DESC)::INT
               AS demand_rank,
           rank() OVER (PARTITION BY metro, year ORDER BY price_reduced_count / active_list_count)::INT
               AS firmness_rank
    FROM listings_zip_year JOIN zip_geography USING (zip)
    WHERE metro IS NOT NULL AND median_DOM IS NOT NULL AND active_list_count > 0
)
SELECT *, rank() OVER (PARTITION BY metro, year ORDER BY speed_rank + demand_rank + firmness_rank)::INT AS heat_rank
FROM ranks
