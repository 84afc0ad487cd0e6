-- uses: stored_directory
SELECT *
FROM stored_directory AS places(
    country, code, city, state_name, state, county_name, county, community_name, community, lat, lon, point_accuracy)
