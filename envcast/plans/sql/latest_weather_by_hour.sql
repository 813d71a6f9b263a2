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
best AS (
  SELECT location_id, date, utc_offset_seconds, arg_max({'run_id': run_id, 'fetched_at': fetched_at, 'temperature_2m': temperature_2m, 'relative_humidity_2m': relative_humidity_2m, 'precipitation_probability': precipitation_probability, 'precipitation': precipitation, 'wind_speed_10m': wind_speed_10m, 'soil_temperature_0cm': soil_temperature_0cm, 'soil_moisture_0_to_1cm': soil_moisture_0_to_1cm}, (fetched_at, run_id)) AS r
  FROM w GROUP BY location_id, date, utc_offset_seconds
)
SELECT location_id, date, utc_offset_seconds, r.run_id, r.fetched_at, r.temperature_2m, r.relative_humidity_2m, r.precipitation_probability, r.precipitation, r.wind_speed_10m, r.soil_temperature_0cm, r.soil_moisture_0_to_1cm
FROM best
