WITH
l AS (
  SELECT *, CAST(TIMESTAMPTZ '2026-06-01 00:00:00+00' AT TIME ZONE timezone AS DATE) AS start_date FROM locations
),
r AS (
  SELECT location_id, 'forecast' AS feed, latitude, longitude,
    ['temperature_2m', 'relative_humidity_2m', 'precipitation_probability', 'precipitation', 'wind_speed_10m', 'soil_temperature_0cm', 'soil_moisture_0_to_1cm'] AS variables,
    'auto' AS timezone, 'fahrenheit' AS temperature_unit, 'mph' AS wind_speed_unit, 'inch' AS precipitation_unit,
    NULL AS domains, start_date, start_date + 7 AS end_date
  FROM l
  UNION ALL
  SELECT location_id, 'air_quality', latitude, longitude,
    ['pm10', 'pm2_5', 'carbon_monoxide', 'ozone', 'nitrogen_dioxide', 'sulphur_dioxide', 'us_aqi', 'us_aqi_pm2_5', 'us_aqi_pm10', 'us_aqi_nitrogen_dioxide', 'us_aqi_carbon_monoxide', 'us_aqi_ozone', 'us_aqi_sulphur_dioxide', 'grass_pollen', 'ragweed_pollen', 'olive_pollen', 'mugwort_pollen', 'birch_pollen', 'alder_pollen'],
    'auto', NULL, NULL, NULL, 'cams_global', start_date, least(start_date + 7, DATE '2026-06-05')
  FROM l
)
SELECT * FROM r WHERE end_date >= start_date
