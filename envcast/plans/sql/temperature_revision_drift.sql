WITH
w AS (
  SELECT location_id, run_id, date, utc_offset_seconds, fetched_at, ingested_at,
    CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS temperature_2m,
    CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END AS relative_humidity_2m,
    CASE WHEN isnan(precipitation_probability) THEN NULL ELSE precipitation_probability END AS precipitation_probability,
    CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END AS precipitation,
    CASE WHEN isnan(wind_speed_10m) THEN NULL ELSE wind_speed_10m END AS wind_speed_10m,
    CASE WHEN isnan(soil_temperature_0cm) THEN NULL ELSE soil_temperature_0cm END AS soil_temperature_0cm,
    CASE WHEN isnan(soil_moisture_0_to_1cm) THEN NULL ELSE soil_moisture_0_to_1cm END AS soil_moisture_0_to_1cm
  FROM weather_hourly
),
h AS (SELECT DISTINCT location_id, run_id, date, utc_offset_seconds, fetched_at, temperature_2m FROM w WHERE temperature_2m IS NOT NULL)
SELECT location_id, date, utc_offset_seconds, count(DISTINCT run_id) AS runs,
  arg_min(temperature_2m, (fetched_at, run_id)) AS first_temperature,
  arg_max(temperature_2m, (fetched_at, run_id)) AS last_temperature,
  arg_max(temperature_2m, (fetched_at, run_id)) - arg_min(temperature_2m, (fetched_at, run_id)) AS revision
FROM h GROUP BY location_id, date, utc_offset_seconds HAVING count(DISTINCT run_id) >= 2
