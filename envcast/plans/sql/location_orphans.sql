SELECT 'weather_hourly' AS table_name, location_id, count(*) AS rows FROM weather_hourly WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL) GROUP BY location_id
UNION ALL
SELECT 'air_hourly' AS table_name, location_id, count(*) AS rows FROM air_hourly WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL) GROUP BY location_id
UNION ALL
SELECT 'forecast_responses' AS table_name, location_id, count(*) AS rows FROM forecast_responses WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL) GROUP BY location_id
