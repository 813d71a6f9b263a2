SELECT 'weather_hourly' AS table_name, location_id, run_id, date, utc_offset_seconds, 'temperature_2m' AS column_name, temperature_2m AS value FROM weather_hourly WHERE NOT isnan(temperature_2m) AND (temperature_2m < -80 OR temperature_2m > 140)
UNION ALL
SELECT 'weather_hourly' AS table_name, location_id, run_id, date, utc_offset_seconds, 'relative_humidity_2m' AS column_name, relative_humidity_2m AS value FROM weather_hourly WHERE NOT isnan(relative_humidity_2m) AND (relative_humidity_2m < 0 OR relative_humidity_2m > 100)
UNION ALL
SELECT 'weather_hourly' AS table_name, location_id, run_id, date, utc_offset_seconds, 'precipitation_probability' AS column_name, precipitation_probability AS value FROM weather_hourly WHERE NOT isnan(precipitation_probability) AND (precipitation_probability < 0 OR precipitation_probability > 100)
UNION ALL
SELECT 'weather_hourly' AS table_name, location_id, run_id, date, utc_offset_seconds, 'precipitation' AS column_name, precipitation AS value FROM weather_hourly WHERE NOT isnan(precipitation) AND (precipitation < 0)
UNION ALL
SELECT 'weather_hourly' AS table_name, location_id, run_id, date, utc_offset_seconds, 'wind_speed_10m' AS column_name, wind_speed_10m AS value FROM weather_hourly WHERE NOT isnan(wind_speed_10m) AND (wind_speed_10m < 0)
UNION ALL
SELECT 'weather_hourly' AS table_name, location_id, run_id, date, utc_offset_seconds, 'soil_temperature_0cm' AS column_name, soil_temperature_0cm AS value FROM weather_hourly WHERE NOT isnan(soil_temperature_0cm) AND (soil_temperature_0cm < -80 OR soil_temperature_0cm > 140)
UNION ALL
SELECT 'weather_hourly' AS table_name, location_id, run_id, date, utc_offset_seconds, 'soil_moisture_0_to_1cm' AS column_name, soil_moisture_0_to_1cm AS value FROM weather_hourly WHERE NOT isnan(soil_moisture_0_to_1cm) AND (soil_moisture_0_to_1cm < 0 OR soil_moisture_0_to_1cm > 1)
UNION ALL
SELECT 'air_hourly' AS table_name, location_id, run_id, date, utc_offset_seconds, 'pm10' AS column_name, pm10 AS value FROM air_hourly WHERE NOT isnan(pm10) AND (pm10 < 0)
UNION ALL
SELECT 'air_hourly' AS table_name, location_id, run_id, date, utc_offset_seconds, 'pm2_5' AS column_name, pm2_5 AS value FROM air_hourly WHERE NOT isnan(pm2_5) AND (pm2_5 < 0)
UNION ALL
SELECT 'air_hourly' AS table_name, location_id, run_id, date, utc_offset_seconds, 'carbon_monoxide' AS column_name, carbon_monoxide AS value FROM air_hourly WHERE NOT isnan(carbon_monoxide) AND (carbon_monoxide < 0)
UNION ALL
SELECT 'air_hourly' AS table_name, location_id, run_id, date, utc_offset_seconds, 'ozone' AS column_name, ozone AS value FROM air_hourly WHERE NOT isnan(ozone) AND (ozone < 0)
UNION ALL
SELECT 'air_hourly' AS table_name, location_id, run_id, date, utc_offset_seconds, 'nitrogen_dioxide' AS column_name, nitrogen_dioxide AS value FROM air_hourly WHERE NOT isnan(nitrogen_dioxide) AND (nitrogen_dioxide < 0)
UNION ALL
SELECT 'air_hourly' AS table_name, location_id, run_id, date, utc_offset_seconds, 'sulphur_dioxide' AS column_name, sulphur_dioxide AS value FROM air_hourly WHERE NOT isnan(sulphur_dioxide) AND (sulphur_dioxide < 0)
UNION ALL
SELECT 'air_hourly' AS table_name, location_id, run_id, date, utc_offset_seconds, 'us_aqi' AS column_name, us_aqi AS value FROM air_hourly WHERE NOT isnan(us_aqi) AND (us_aqi < 0 OR us_aqi > 500)
UNION ALL
SELECT 'air_hourly' AS table_name, location_id, run_id, date, utc_offset_seconds, 'us_aqi_pm2_5' AS column_name, us_aqi_pm2_5 AS value FROM air_hourly WHERE NOT isnan(us_aqi_pm2_5) AND (us_aqi_pm2_5 < 0 OR us_aqi_pm2_5 > 500)
UNION ALL
SELECT 'air_hourly' AS table_name, location_id, run_id, date, utc_offset_seconds, 'us_aqi_pm10' AS column_name, us_aqi_pm10 AS value FROM air_hourly WHERE NOT isnan(us_aqi_pm10) AND (us_aqi_pm10 < 0 OR us_aqi_pm10 > 500)
UNION ALL
SELECT 'air_hourly' AS table_name, location_id, run_id, date, utc_offset_seconds, 'us_aqi_nitrogen_dioxide' AS column_name, us_aqi_nitrogen_dioxide AS value FROM air_hourly WHERE NOT isnan(us_aqi_nitrogen_dioxide) AND (us_aqi_nitrogen_dioxide < 0 OR us_aqi_nitrogen_dioxide > 500)
UNION ALL
SELECT 'air_hourly' AS table_name, location_id, run_id, date, utc_offset_seconds, 'us_aqi_carbon_monoxide' AS column_name, us_aqi_carbon_monoxide AS value FROM air_hourly WHERE NOT isnan(us_aqi_carbon_monoxide) AND (us_aqi_carbon_monoxide < 0 OR us_aqi_carbon_monoxide > 500)
UNION ALL
SELECT 'air_hourly' AS table_name, location_id, run_id, date, utc_offset_seconds, 'us_aqi_ozone' AS column_name, us_aqi_ozone AS value FROM air_hourly WHERE NOT isnan(us_aqi_ozone) AND (us_aqi_ozone < 0 OR us_aqi_ozone > 500)
UNION ALL
SELECT 'air_hourly' AS table_name, location_id, run_id, date, utc_offset_seconds, 'us_aqi_sulphur_dioxide' AS column_name, us_aqi_sulphur_dioxide AS value FROM air_hourly WHERE NOT isnan(us_aqi_sulphur_dioxide) AND (us_aqi_sulphur_dioxide < 0 OR us_aqi_sulphur_dioxide > 500)
UNION ALL
SELECT 'air_hourly' AS table_name, location_id, run_id, date, utc_offset_seconds, 'grass_pollen' AS column_name, grass_pollen AS value FROM air_hourly WHERE NOT isnan(grass_pollen) AND (grass_pollen < 0)
UNION ALL
SELECT 'air_hourly' AS table_name, location_id, run_id, date, utc_offset_seconds, 'ragweed_pollen' AS column_name, ragweed_pollen AS value FROM air_hourly WHERE NOT isnan(ragweed_pollen) AND (ragweed_pollen < 0)
UNION ALL
SELECT 'air_hourly' AS table_name, location_id, run_id, date, utc_offset_seconds, 'olive_pollen' AS column_name, olive_pollen AS value FROM air_hourly WHERE NOT isnan(olive_pollen) AND (olive_pollen < 0)
UNION ALL
SELECT 'air_hourly' AS table_name, location_id, run_id, date, utc_offset_seconds, 'mugwort_pollen' AS column_name, mugwort_pollen AS value FROM air_hourly WHERE NOT isnan(mugwort_pollen) AND (mugwort_pollen < 0)
UNION ALL
SELECT 'air_hourly' AS table_name, location_id, run_id, date, utc_offset_seconds, 'birch_pollen' AS column_name, birch_pollen AS value FROM air_hourly WHERE NOT isnan(birch_pollen) AND (birch_pollen < 0)
UNION ALL
SELECT 'air_hourly' AS table_name, location_id, run_id, date, utc_offset_seconds, 'alder_pollen' AS column_name, alder_pollen AS value FROM air_hourly WHERE NOT isnan(alder_pollen) AND (alder_pollen < 0)
