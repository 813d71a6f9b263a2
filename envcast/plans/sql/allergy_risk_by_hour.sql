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
p AS (
  SELECT *, (coalesce(grass_pollen, 0::DOUBLE) + coalesce(ragweed_pollen, 0::DOUBLE) + coalesce(birch_pollen, 0::DOUBLE) + coalesce(alder_pollen, 0::DOUBLE) + coalesce(mugwort_pollen, 0::DOUBLE) + coalesce(olive_pollen, 0::DOUBLE)) / 6::DOUBLE AS pollen_mean FROM m
),
s AS (
  SELECT *,
    CASE WHEN ((CASE WHEN (soil_temperature_0cm) < 50::DOUBLE THEN 50::DOUBLE WHEN (soil_temperature_0cm) > 80::DOUBLE THEN 80::DOUBLE ELSE (soil_temperature_0cm) END - 50::DOUBLE) / 30::DOUBLE * 40::DOUBLE + (1::DOUBLE - precipitation_probability / 100::DOUBLE) * 20::DOUBLE + CASE WHEN (1::DOUBLE - wind_speed_10m / 20::DOUBLE) < 0::DOUBLE THEN 0::DOUBLE WHEN (1::DOUBLE - wind_speed_10m / 20::DOUBLE) > 1::DOUBLE THEN 1::DOUBLE ELSE (1::DOUBLE - wind_speed_10m / 20::DOUBLE) END * 20::DOUBLE + (1::DOUBLE - CASE WHEN (soil_moisture_0_to_1cm) < 0::DOUBLE THEN 0::DOUBLE WHEN (soil_moisture_0_to_1cm) > 0.5::DOUBLE THEN 0.5::DOUBLE ELSE (soil_moisture_0_to_1cm) END / 0.5::DOUBLE) * 20::DOUBLE) < 0::DOUBLE THEN 0::DOUBLE WHEN ((CASE WHEN (soil_temperature_0cm) < 50::DOUBLE THEN 50::DOUBLE WHEN (soil_temperature_0cm) > 80::DOUBLE THEN 80::DOUBLE ELSE (soil_temperature_0cm) END - 50::DOUBLE) / 30::DOUBLE * 40::DOUBLE + (1::DOUBLE - precipitation_probability / 100::DOUBLE) * 20::DOUBLE + CASE WHEN (1::DOUBLE - wind_speed_10m / 20::DOUBLE) < 0::DOUBLE THEN 0::DOUBLE WHEN (1::DOUBLE - wind_speed_10m / 20::DOUBLE) > 1::DOUBLE THEN 1::DOUBLE ELSE (1::DOUBLE - wind_speed_10m / 20::DOUBLE) END * 20::DOUBLE + (1::DOUBLE - CASE WHEN (soil_moisture_0_to_1cm) < 0::DOUBLE THEN 0::DOUBLE WHEN (soil_moisture_0_to_1cm) > 0.5::DOUBLE THEN 0.5::DOUBLE ELSE (soil_moisture_0_to_1cm) END / 0.5::DOUBLE) * 20::DOUBLE) > 100::DOUBLE THEN 100::DOUBLE ELSE ((CASE WHEN (soil_temperature_0cm) < 50::DOUBLE THEN 50::DOUBLE WHEN (soil_temperature_0cm) > 80::DOUBLE THEN 80::DOUBLE ELSE (soil_temperature_0cm) END - 50::DOUBLE) / 30::DOUBLE * 40::DOUBLE + (1::DOUBLE - precipitation_probability / 100::DOUBLE) * 20::DOUBLE + CASE WHEN (1::DOUBLE - wind_speed_10m / 20::DOUBLE) < 0::DOUBLE THEN 0::DOUBLE WHEN (1::DOUBLE - wind_speed_10m / 20::DOUBLE) > 1::DOUBLE THEN 1::DOUBLE ELSE (1::DOUBLE - wind_speed_10m / 20::DOUBLE) END * 20::DOUBLE + (1::DOUBLE - CASE WHEN (soil_moisture_0_to_1cm) < 0::DOUBLE THEN 0::DOUBLE WHEN (soil_moisture_0_to_1cm) > 0.5::DOUBLE THEN 0.5::DOUBLE ELSE (soil_moisture_0_to_1cm) END / 0.5::DOUBLE) * 20::DOUBLE) END AS planting_readiness
  FROM p
),
s2 AS (
  SELECT *,
    CASE WHEN (CASE WHEN (pm2_5 / 35::DOUBLE) < 0::DOUBLE THEN 0::DOUBLE WHEN (pm2_5 / 35::DOUBLE) > 1::DOUBLE THEN 1::DOUBLE ELSE (pm2_5 / 35::DOUBLE) END * 25::DOUBLE + CASE WHEN (ozone / 70::DOUBLE) < 0::DOUBLE THEN 0::DOUBLE WHEN (ozone / 70::DOUBLE) > 1::DOUBLE THEN 1::DOUBLE ELSE (ozone / 70::DOUBLE) END * 15::DOUBLE + CASE WHEN (pollen_mean / 200::DOUBLE) < 0::DOUBLE THEN 0::DOUBLE WHEN (pollen_mean / 200::DOUBLE) > 1::DOUBLE THEN 1::DOUBLE ELSE (pollen_mean / 200::DOUBLE) END * 60::DOUBLE) < 0::DOUBLE THEN 0::DOUBLE WHEN (CASE WHEN (pm2_5 / 35::DOUBLE) < 0::DOUBLE THEN 0::DOUBLE WHEN (pm2_5 / 35::DOUBLE) > 1::DOUBLE THEN 1::DOUBLE ELSE (pm2_5 / 35::DOUBLE) END * 25::DOUBLE + CASE WHEN (ozone / 70::DOUBLE) < 0::DOUBLE THEN 0::DOUBLE WHEN (ozone / 70::DOUBLE) > 1::DOUBLE THEN 1::DOUBLE ELSE (ozone / 70::DOUBLE) END * 15::DOUBLE + CASE WHEN (pollen_mean / 200::DOUBLE) < 0::DOUBLE THEN 0::DOUBLE WHEN (pollen_mean / 200::DOUBLE) > 1::DOUBLE THEN 1::DOUBLE ELSE (pollen_mean / 200::DOUBLE) END * 60::DOUBLE) > 100::DOUBLE THEN 100::DOUBLE ELSE (CASE WHEN (pm2_5 / 35::DOUBLE) < 0::DOUBLE THEN 0::DOUBLE WHEN (pm2_5 / 35::DOUBLE) > 1::DOUBLE THEN 1::DOUBLE ELSE (pm2_5 / 35::DOUBLE) END * 25::DOUBLE + CASE WHEN (ozone / 70::DOUBLE) < 0::DOUBLE THEN 0::DOUBLE WHEN (ozone / 70::DOUBLE) > 1::DOUBLE THEN 1::DOUBLE ELSE (ozone / 70::DOUBLE) END * 15::DOUBLE + CASE WHEN (pollen_mean / 200::DOUBLE) < 0::DOUBLE THEN 0::DOUBLE WHEN (pollen_mean / 200::DOUBLE) > 1::DOUBLE THEN 1::DOUBLE ELSE (pollen_mean / 200::DOUBLE) END * 60::DOUBLE) END AS allergy_risk
  FROM s
),
f AS (
  SELECT location_id, run_id, date, temperature_2m, relative_humidity_2m, precipitation_probability, precipitation, wind_speed_10m, soil_temperature_0cm, soil_moisture_0_to_1cm, pm10, pm2_5, carbon_monoxide, ozone, nitrogen_dioxide, sulphur_dioxide, us_aqi, us_aqi_pm2_5, us_aqi_pm10, us_aqi_nitrogen_dioxide, us_aqi_carbon_monoxide, us_aqi_ozone, us_aqi_sulphur_dioxide, grass_pollen, ragweed_pollen, olive_pollen, mugwort_pollen, birch_pollen, alder_pollen, planting_readiness, allergy_risk,
    CASE WHEN wind_speed_10m > 15 THEN 1 ELSE 0 END AS high_wind_flag,
    CASE WHEN precipitation_probability > 50 THEN 1 ELSE 0 END AS rain_expected_flag,
    CASE WHEN soil_moisture_0_to_1cm > 0.35 THEN 1 ELSE 0 END AS soil_too_wet_flag,
    CASE WHEN us_aqi > 100 THEN 1 ELSE 0 END AS poor_air_quality_flag,
    CASE WHEN pollen_mean > 150 THEN 1 ELSE 0 END AS high_pollen_flag,
    CASE WHEN temperature_2m >= 85 THEN 1 ELSE 0 END AS heat_stress_flag,
    CASE WHEN allergy_risk >= 60 THEN 1 ELSE 0 END AS respiratory_risk_flag,
    CASE WHEN planting_readiness >= 65 AND allergy_risk <= 40 AND coalesce(wind_speed_10m > 15, false) = false AND coalesce(precipitation_probability > 50, false) = false AND coalesce(us_aqi > 100, false) = false THEN 1 ELSE 0 END AS best_overall_day_flag
  FROM s2
)
SELECT location_id, run_id, date, allergy_risk FROM f
