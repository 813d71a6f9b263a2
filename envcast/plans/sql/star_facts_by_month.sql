WITH
months AS (
  SELECT location_id, run_id, CAST(date_trunc('month', min(fetched_at) AT TIME ZONE 'UTC') AS DATE) AS load_month
  FROM weather_hourly GROUP BY location_id, run_id
),
staging AS (SELECT * FROM {enriched_hours} JOIN months USING (location_id, run_id) WHERE location_id IN (SELECT location_id FROM locations)),
hour_keys AS (SELECT date, row_number() OVER (ORDER BY min(load_month), date) AS datetime_id FROM staging GROUP BY date),
place_keys AS (SELECT location_id, row_number() OVER (ORDER BY min(load_month), location_id) AS env_id FROM staging GROUP BY location_id)
SELECT load_month, datetime_id, env_id, run_id, temperature_2m, wind_speed_10m, precipitation_probability, soil_temperature_0cm, soil_moisture_0_to_1cm,
  pm2_5 AS pm25, ozone, CAST(round_even(us_aqi, 0) AS INTEGER) AS us_aqi, grass_pollen, ragweed_pollen, birch_pollen, alder_pollen, mugwort_pollen, olive_pollen,
  planting_readiness, allergy_risk, high_wind_flag = 1 AS high_wind_flag, rain_expected_flag = 1 AS rain_expected_flag, soil_too_wet_flag = 1 AS soil_too_wet_flag, poor_air_quality_flag = 1 AS poor_air_quality_flag, high_pollen_flag = 1 AS high_pollen_flag, heat_stress_flag = 1 AS heat_stress_flag, respiratory_risk_flag = 1 AS respiratory_risk_flag, best_overall_day_flag = 1 AS best_overall_day_flag
FROM staging JOIN hour_keys USING (date) JOIN place_keys USING (location_id)
