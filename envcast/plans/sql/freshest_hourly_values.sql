WITH landed AS (
  SELECT location_id, run_id, date, utc_offset_seconds, fetched_at, temperature_2m, relative_humidity_2m, precipitation_probability, precipitation, wind_speed_10m, soil_temperature_0cm, soil_moisture_0_to_1cm, NULL::DOUBLE AS pm10, NULL::DOUBLE AS pm2_5, NULL::DOUBLE AS carbon_monoxide, NULL::DOUBLE AS ozone, NULL::DOUBLE AS nitrogen_dioxide, NULL::DOUBLE AS sulphur_dioxide, NULL::DOUBLE AS us_aqi, NULL::DOUBLE AS us_aqi_pm2_5, NULL::DOUBLE AS us_aqi_pm10, NULL::DOUBLE AS us_aqi_nitrogen_dioxide, NULL::DOUBLE AS us_aqi_carbon_monoxide, NULL::DOUBLE AS us_aqi_ozone, NULL::DOUBLE AS us_aqi_sulphur_dioxide, NULL::DOUBLE AS grass_pollen, NULL::DOUBLE AS ragweed_pollen, NULL::DOUBLE AS olive_pollen, NULL::DOUBLE AS mugwort_pollen, NULL::DOUBLE AS birch_pollen, NULL::DOUBLE AS alder_pollen FROM weather_hourly
  UNION ALL SELECT location_id, run_id, date, utc_offset_seconds, fetched_at, NULL::DOUBLE AS temperature_2m, NULL::DOUBLE AS relative_humidity_2m, NULL::DOUBLE AS precipitation_probability, NULL::DOUBLE AS precipitation, NULL::DOUBLE AS wind_speed_10m, NULL::DOUBLE AS soil_temperature_0cm, NULL::DOUBLE AS soil_moisture_0_to_1cm, pm10, pm2_5, carbon_monoxide, ozone, nitrogen_dioxide, sulphur_dioxide, us_aqi, us_aqi_pm2_5, us_aqi_pm10, us_aqi_nitrogen_dioxide, us_aqi_carbon_monoxide, us_aqi_ozone, us_aqi_sulphur_dioxide, grass_pollen, ragweed_pollen, olive_pollen, mugwort_pollen, birch_pollen, alder_pollen FROM air_hourly
  UNION ALL SELECT d.location_id, d.run_id, d.date, CAST(epoch(d.date) - epoch(d.time_utc) AS INTEGER) AS utc_offset_seconds, r.fetched_at, temperature_2m, relative_humidity_2m, precipitation_probability, precipitation, wind_speed_10m, soil_temperature_0cm, soil_moisture_0_to_1cm, NULL::DOUBLE AS pm10, NULL::DOUBLE AS pm2_5, NULL::DOUBLE AS carbon_monoxide, NULL::DOUBLE AS ozone, NULL::DOUBLE AS nitrogen_dioxide, NULL::DOUBLE AS sulphur_dioxide, NULL::DOUBLE AS us_aqi, NULL::DOUBLE AS us_aqi_pm2_5, NULL::DOUBLE AS us_aqi_pm10, NULL::DOUBLE AS us_aqi_nitrogen_dioxide, NULL::DOUBLE AS us_aqi_carbon_monoxide, NULL::DOUBLE AS us_aqi_ozone, NULL::DOUBLE AS us_aqi_sulphur_dioxide, NULL::DOUBLE AS grass_pollen, NULL::DOUBLE AS ragweed_pollen, NULL::DOUBLE AS olive_pollen, NULL::DOUBLE AS mugwort_pollen, NULL::DOUBLE AS birch_pollen, NULL::DOUBLE AS alder_pollen FROM {decoded_weather_hours} d JOIN forecast_responses r USING (response_id)
  UNION ALL SELECT d.location_id, d.run_id, d.date, CAST(epoch(d.date) - epoch(d.time_utc) AS INTEGER) AS utc_offset_seconds, r.fetched_at, NULL::DOUBLE AS temperature_2m, NULL::DOUBLE AS relative_humidity_2m, NULL::DOUBLE AS precipitation_probability, NULL::DOUBLE AS precipitation, NULL::DOUBLE AS wind_speed_10m, NULL::DOUBLE AS soil_temperature_0cm, NULL::DOUBLE AS soil_moisture_0_to_1cm, pm10, pm2_5, carbon_monoxide, ozone, nitrogen_dioxide, sulphur_dioxide, us_aqi, us_aqi_pm2_5, us_aqi_pm10, us_aqi_nitrogen_dioxide, us_aqi_carbon_monoxide, us_aqi_ozone, us_aqi_sulphur_dioxide, grass_pollen, ragweed_pollen, olive_pollen, mugwort_pollen, birch_pollen, alder_pollen FROM {decoded_air_hours} d JOIN forecast_responses r USING (response_id)
),
picked AS (SELECT location_id, date, utc_offset_seconds,
  arg_max(temperature_2m, (fetched_at, run_id, temperature_2m)) FILTER (NOT isnan(temperature_2m) AND temperature_2m >= -80.0 AND temperature_2m <= 140.0) AS temperature_2m,
  arg_max(relative_humidity_2m, (fetched_at, run_id, relative_humidity_2m)) FILTER (NOT isnan(relative_humidity_2m) AND relative_humidity_2m >= 0.0 AND relative_humidity_2m <= 100.0) AS relative_humidity_2m,
  arg_max(precipitation_probability, (fetched_at, run_id, precipitation_probability)) FILTER (NOT isnan(precipitation_probability) AND precipitation_probability >= 0.0 AND precipitation_probability <= 100.0) AS precipitation_probability,
  arg_max(precipitation, (fetched_at, run_id, precipitation)) FILTER (NOT isnan(precipitation) AND precipitation >= 0.0) AS precipitation,
  arg_max(wind_speed_10m, (fetched_at, run_id, wind_speed_10m)) FILTER (NOT isnan(wind_speed_10m) AND wind_speed_10m >= 0.0) AS wind_speed_10m,
  arg_max(soil_temperature_0cm, (fetched_at, run_id, soil_temperature_0cm)) FILTER (NOT isnan(soil_temperature_0cm) AND soil_temperature_0cm >= -80.0 AND soil_temperature_0cm <= 140.0) AS soil_temperature_0cm,
  arg_max(soil_moisture_0_to_1cm, (fetched_at, run_id, soil_moisture_0_to_1cm)) FILTER (NOT isnan(soil_moisture_0_to_1cm) AND soil_moisture_0_to_1cm >= 0.0 AND soil_moisture_0_to_1cm <= 1.0) AS soil_moisture_0_to_1cm,
  arg_max(pm10, (fetched_at, run_id, pm10)) FILTER (NOT isnan(pm10) AND pm10 >= 0.0) AS pm10,
  arg_max(pm2_5, (fetched_at, run_id, pm2_5)) FILTER (NOT isnan(pm2_5) AND pm2_5 >= 0.0) AS pm2_5,
  arg_max(carbon_monoxide, (fetched_at, run_id, carbon_monoxide)) FILTER (NOT isnan(carbon_monoxide) AND carbon_monoxide >= 0.0) AS carbon_monoxide,
  arg_max(ozone, (fetched_at, run_id, ozone)) FILTER (NOT isnan(ozone) AND ozone >= 0.0) AS ozone,
  arg_max(nitrogen_dioxide, (fetched_at, run_id, nitrogen_dioxide)) FILTER (NOT isnan(nitrogen_dioxide) AND nitrogen_dioxide >= 0.0) AS nitrogen_dioxide,
  arg_max(sulphur_dioxide, (fetched_at, run_id, sulphur_dioxide)) FILTER (NOT isnan(sulphur_dioxide) AND sulphur_dioxide >= 0.0) AS sulphur_dioxide,
  arg_max(us_aqi, (fetched_at, run_id, us_aqi)) FILTER (NOT isnan(us_aqi) AND us_aqi >= 0.0 AND us_aqi <= 500.0) AS us_aqi,
  arg_max(us_aqi_pm2_5, (fetched_at, run_id, us_aqi_pm2_5)) FILTER (NOT isnan(us_aqi_pm2_5) AND us_aqi_pm2_5 >= 0.0 AND us_aqi_pm2_5 <= 500.0) AS us_aqi_pm2_5,
  arg_max(us_aqi_pm10, (fetched_at, run_id, us_aqi_pm10)) FILTER (NOT isnan(us_aqi_pm10) AND us_aqi_pm10 >= 0.0 AND us_aqi_pm10 <= 500.0) AS us_aqi_pm10,
  arg_max(us_aqi_nitrogen_dioxide, (fetched_at, run_id, us_aqi_nitrogen_dioxide)) FILTER (NOT isnan(us_aqi_nitrogen_dioxide) AND us_aqi_nitrogen_dioxide >= 0.0 AND us_aqi_nitrogen_dioxide <= 500.0) AS us_aqi_nitrogen_dioxide,
  arg_max(us_aqi_carbon_monoxide, (fetched_at, run_id, us_aqi_carbon_monoxide)) FILTER (NOT isnan(us_aqi_carbon_monoxide) AND us_aqi_carbon_monoxide >= 0.0 AND us_aqi_carbon_monoxide <= 500.0) AS us_aqi_carbon_monoxide,
  arg_max(us_aqi_ozone, (fetched_at, run_id, us_aqi_ozone)) FILTER (NOT isnan(us_aqi_ozone) AND us_aqi_ozone >= 0.0 AND us_aqi_ozone <= 500.0) AS us_aqi_ozone,
  arg_max(us_aqi_sulphur_dioxide, (fetched_at, run_id, us_aqi_sulphur_dioxide)) FILTER (NOT isnan(us_aqi_sulphur_dioxide) AND us_aqi_sulphur_dioxide >= 0.0 AND us_aqi_sulphur_dioxide <= 500.0) AS us_aqi_sulphur_dioxide,
  arg_max(grass_pollen, (fetched_at, run_id, grass_pollen)) FILTER (NOT isnan(grass_pollen) AND grass_pollen >= 0.0) AS grass_pollen,
  arg_max(ragweed_pollen, (fetched_at, run_id, ragweed_pollen)) FILTER (NOT isnan(ragweed_pollen) AND ragweed_pollen >= 0.0) AS ragweed_pollen,
  arg_max(olive_pollen, (fetched_at, run_id, olive_pollen)) FILTER (NOT isnan(olive_pollen) AND olive_pollen >= 0.0) AS olive_pollen,
  arg_max(mugwort_pollen, (fetched_at, run_id, mugwort_pollen)) FILTER (NOT isnan(mugwort_pollen) AND mugwort_pollen >= 0.0) AS mugwort_pollen,
  arg_max(birch_pollen, (fetched_at, run_id, birch_pollen)) FILTER (NOT isnan(birch_pollen) AND birch_pollen >= 0.0) AS birch_pollen,
  arg_max(alder_pollen, (fetched_at, run_id, alder_pollen)) FILTER (NOT isnan(alder_pollen) AND alder_pollen >= 0.0) AS alder_pollen
FROM landed GROUP BY location_id, date, utc_offset_seconds)
SELECT * FROM picked WHERE coalesce(temperature_2m, relative_humidity_2m, precipitation_probability, precipitation, wind_speed_10m, soil_temperature_0cm, soil_moisture_0_to_1cm, pm10, pm2_5, carbon_monoxide, ozone, nitrogen_dioxide, sulphur_dioxide, us_aqi, us_aqi_pm2_5, us_aqi_pm10, us_aqi_nitrogen_dioxide, us_aqi_carbon_monoxide, us_aqi_ozone, us_aqi_sulphur_dioxide, grass_pollen, ragweed_pollen, olive_pollen, mugwort_pollen, birch_pollen, alder_pollen) IS NOT NULL
