WITH
used AS (
  SELECT location_id, run_id, date, utc_offset_seconds, fetched_at, 'temperature_2m' AS variable, temperature_2m AS value FROM weather_hourly WHERE NOT isnan(temperature_2m) AND temperature_2m BETWEEN -80 AND 140
  UNION ALL
  SELECT location_id, run_id, date, utc_offset_seconds, fetched_at, 'relative_humidity_2m' AS variable, relative_humidity_2m AS value FROM weather_hourly WHERE NOT isnan(relative_humidity_2m) AND relative_humidity_2m BETWEEN 0 AND 100
  UNION ALL
  SELECT location_id, run_id, date, utc_offset_seconds, fetched_at, 'precipitation_probability' AS variable, precipitation_probability AS value FROM weather_hourly WHERE NOT isnan(precipitation_probability) AND precipitation_probability BETWEEN 0 AND 100
  UNION ALL
  SELECT location_id, run_id, date, utc_offset_seconds, fetched_at, 'precipitation' AS variable, precipitation AS value FROM weather_hourly WHERE NOT isnan(precipitation) AND precipitation >= 0
  UNION ALL
  SELECT location_id, run_id, date, utc_offset_seconds, fetched_at, 'wind_speed_10m' AS variable, wind_speed_10m AS value FROM weather_hourly WHERE NOT isnan(wind_speed_10m) AND wind_speed_10m >= 0
  UNION ALL
  SELECT location_id, run_id, date, utc_offset_seconds, fetched_at, 'soil_temperature_0cm' AS variable, soil_temperature_0cm AS value FROM weather_hourly WHERE NOT isnan(soil_temperature_0cm) AND soil_temperature_0cm BETWEEN -80 AND 140
  UNION ALL
  SELECT location_id, run_id, date, utc_offset_seconds, fetched_at, 'soil_moisture_0_to_1cm' AS variable, soil_moisture_0_to_1cm AS value FROM weather_hourly WHERE NOT isnan(soil_moisture_0_to_1cm) AND soil_moisture_0_to_1cm BETWEEN 0 AND 1
),
h AS (
  SELECT DISTINCT variable, location_id, run_id, date, value, epoch_us(fetched_at) AS fetched_us,
    (CAST(epoch(date) AS BIGINT) - utc_offset_seconds) * 1000000 AS instant_us
  FROM used
),
ref AS (
  SELECT * FROM h WHERE fetched_us <= instant_us
  QUALIFY row_number() OVER (PARTITION BY variable, location_id, instant_us ORDER BY fetched_us DESC, run_id DESC, date DESC) = 1
)
SELECT h.variable, CAST(floor((h.instant_us - h.fetched_us) / 86400000000) AS INTEGER) AS lead_day,
  count(*) AS rows, avg(abs(h.value - ref.value)) AS mean_abs_revision
FROM h JOIN ref USING (variable, location_id, instant_us)
WHERE (h.run_id, h.date) <> (ref.run_id, ref.date)
GROUP BY 1, 2
