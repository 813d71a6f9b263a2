WITH
landed AS (SELECT DISTINCT * FROM weather_hourly),
ever AS (
  SELECT a.* FROM landed a WHERE NOT EXISTS (
    SELECT 1 FROM landed b WHERE b.location_id = a.location_id AND b.date = a.date AND b.utc_offset_seconds = a.utc_offset_seconds
      AND b.ingested_at <= a.ingested_at AND (b.fetched_at, b.run_id) > (a.fetched_at, a.run_id)
  )
)
SELECT location_id, date, utc_offset_seconds, run_id, fetched_at, ingested_at AS valid_from,
  lead(ingested_at) OVER (PARTITION BY location_id, date, utc_offset_seconds ORDER BY ingested_at) AS valid_to,
  CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS temperature_2m, CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END AS relative_humidity_2m, CASE WHEN isnan(precipitation_probability) THEN NULL ELSE precipitation_probability END AS precipitation_probability, CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END AS precipitation, CASE WHEN isnan(wind_speed_10m) THEN NULL ELSE wind_speed_10m END AS wind_speed_10m, CASE WHEN isnan(soil_temperature_0cm) THEN NULL ELSE soil_temperature_0cm END AS soil_temperature_0cm, CASE WHEN isnan(soil_moisture_0_to_1cm) THEN NULL ELSE soil_moisture_0_to_1cm END AS soil_moisture_0_to_1cm
FROM ever
