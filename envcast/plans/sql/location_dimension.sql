SELECT location_id, row_number() OVER (ORDER BY location_id) AS env_id, latitude, longitude, location_name FROM locations
