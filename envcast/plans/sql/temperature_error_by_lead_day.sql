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
h AS (
  SELECT DISTINCT location_id, run_id, date, utc_offset_seconds, epoch_us(fetched_at) AS fetched_us, temperature_2m,
    CAST(epoch(date) AS BIGINT) - utc_offset_seconds AS instant
  FROM w WHERE temperature_2m BETWEEN -80 AND 140
),
ref AS (
  SELECT location_id, instant, arg_max(run_id, (fetched_us, run_id)) AS ref_run, arg_max(temperature_2m, (fetched_us, run_id)) AS ref_temp
  FROM h WHERE fetched_us <= instant * 1000000 GROUP BY location_id, instant
)
SELECT h.location_id, CAST(floor((h.instant * 1000000 - h.fetched_us) / 86400000000) AS INTEGER) AS lead_day,
  count(*) AS rows, avg(h.temperature_2m - ref.ref_temp) AS mean_error, avg(abs(h.temperature_2m - ref.ref_temp)) AS mean_abs_error
FROM h JOIN ref ON h.location_id = ref.location_id AND h.instant = ref.instant
WHERE h.run_id <> ref.ref_run
GROUP BY 1, 2
