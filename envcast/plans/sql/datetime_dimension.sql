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
a AS (
  SELECT location_id, run_id, date, utc_offset_seconds, fetched_at, ingested_at,
    CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END AS pm10,
    CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END AS pm2_5,
    CASE WHEN isnan(carbon_monoxide) THEN NULL ELSE carbon_monoxide END AS carbon_monoxide,
    CASE WHEN isnan(ozone) THEN NULL ELSE ozone END AS ozone,
    CASE WHEN isnan(nitrogen_dioxide) THEN NULL ELSE nitrogen_dioxide END AS nitrogen_dioxide,
    CASE WHEN isnan(sulphur_dioxide) THEN NULL ELSE sulphur_dioxide END AS sulphur_dioxide,
    CASE WHEN isnan(us_aqi) THEN NULL ELSE us_aqi END AS us_aqi,
    CASE WHEN isnan(us_aqi_pm2_5) THEN NULL ELSE us_aqi_pm2_5 END AS us_aqi_pm2_5,
    CASE WHEN isnan(us_aqi_pm10) THEN NULL ELSE us_aqi_pm10 END AS us_aqi_pm10,
    CASE WHEN isnan(us_aqi_nitrogen_dioxide) THEN NULL ELSE us_aqi_nitrogen_dioxide END AS us_aqi_nitrogen_dioxide,
    CASE WHEN isnan(us_aqi_carbon_monoxide) THEN NULL ELSE us_aqi_carbon_monoxide END AS us_aqi_carbon_monoxide,
    CASE WHEN isnan(us_aqi_ozone) THEN NULL ELSE us_aqi_ozone END AS us_aqi_ozone,
    CASE WHEN isnan(us_aqi_sulphur_dioxide) THEN NULL ELSE us_aqi_sulphur_dioxide END AS us_aqi_sulphur_dioxide,
    CASE WHEN isnan(grass_pollen) THEN NULL ELSE grass_pollen END AS grass_pollen,
    CASE WHEN isnan(ragweed_pollen) THEN NULL ELSE ragweed_pollen END AS ragweed_pollen,
    CASE WHEN isnan(olive_pollen) THEN NULL ELSE olive_pollen END AS olive_pollen,
    CASE WHEN isnan(mugwort_pollen) THEN NULL ELSE mugwort_pollen END AS mugwort_pollen,
    CASE WHEN isnan(birch_pollen) THEN NULL ELSE birch_pollen END AS birch_pollen,
    CASE WHEN isnan(alder_pollen) THEN NULL ELSE alder_pollen END AS alder_pollen
  FROM air_hourly
),
m AS (
  SELECT w.location_id, w.run_id, w.date,
    w.temperature_2m, w.relative_humidity_2m, w.precipitation_probability, w.precipitation, w.wind_speed_10m, w.soil_temperature_0cm, w.soil_moisture_0_to_1cm,
    a.pm10, a.pm2_5, a.carbon_monoxide, a.ozone, a.nitrogen_dioxide, a.sulphur_dioxide, a.us_aqi, a.us_aqi_pm2_5, a.us_aqi_pm10, a.us_aqi_nitrogen_dioxide, a.us_aqi_carbon_monoxide, a.us_aqi_ozone, a.us_aqi_sulphur_dioxide, a.grass_pollen, a.ragweed_pollen, a.olive_pollen, a.mugwort_pollen, a.birch_pollen, a.alder_pollen
  FROM w JOIN a ON w.location_id = a.location_id AND w.run_id = a.run_id AND w.date = a.date
),
d AS (SELECT DISTINCT date AS timestamp_local FROM m WHERE date IS NOT NULL)
SELECT row_number() OVER (ORDER BY timestamp_local) AS datetime_id, timestamp_local,
  CAST(year(timestamp_local) AS INTEGER) AS year, CAST(month(timestamp_local) AS INTEGER) AS month,
  CAST(day(timestamp_local) AS INTEGER) AS day, CAST(hour(timestamp_local) AS INTEGER) AS hour,
  rpad(dayname(timestamp_local), 9, ' ') AS weekday
FROM d
