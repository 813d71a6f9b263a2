WITH good AS (SELECT * FROM forecast_responses WHERE (CASE WHEN error IS NOT NULL THEN 'fetch_error'
    WHEN time_start IS NULL OR time_end IS NULL OR interval_seconds IS NULL OR interval_seconds <= 0 OR time_end <= time_start THEN 'bad_window'
    WHEN series IS NULL OR len(series) < len(variables)
      OR len(list_filter(series, lambda x: x IS NULL OR len(x) * interval_seconds <> time_end - time_start)) > 0 THEN 'length_mismatch'
  END) IS NULL),
runs AS (
  SELECT run_id FROM good GROUP BY run_id
  HAVING count(*) FILTER (WHERE feed = 'forecast') > 0 AND count(*) FILTER (WHERE feed = 'air_quality') > 0
),
w AS (
  SELECT location_id, run_id, (to_timestamp(time_start + i * interval_seconds) AT TIME ZONE timezone) AS date,
    CASE WHEN isnan(series[list_position(variables, 'temperature_2m')][i + 1]) THEN NULL ELSE series[list_position(variables, 'temperature_2m')][i + 1] END AS temperature_2m, CASE WHEN isnan(series[list_position(variables, 'relative_humidity_2m')][i + 1]) THEN NULL ELSE series[list_position(variables, 'relative_humidity_2m')][i + 1] END AS relative_humidity_2m, CASE WHEN isnan(series[list_position(variables, 'precipitation_probability')][i + 1]) THEN NULL ELSE series[list_position(variables, 'precipitation_probability')][i + 1] END AS precipitation_probability, CASE WHEN isnan(series[list_position(variables, 'precipitation')][i + 1]) THEN NULL ELSE series[list_position(variables, 'precipitation')][i + 1] END AS precipitation, CASE WHEN isnan(series[list_position(variables, 'wind_speed_10m')][i + 1]) THEN NULL ELSE series[list_position(variables, 'wind_speed_10m')][i + 1] END AS wind_speed_10m, CASE WHEN isnan(series[list_position(variables, 'soil_temperature_0cm')][i + 1]) THEN NULL ELSE series[list_position(variables, 'soil_temperature_0cm')][i + 1] END AS soil_temperature_0cm, CASE WHEN isnan(series[list_position(variables, 'soil_moisture_0_to_1cm')][i + 1]) THEN NULL ELSE series[list_position(variables, 'soil_moisture_0_to_1cm')][i + 1] END AS soil_moisture_0_to_1cm
  FROM (SELECT *, unnest(range(0, CAST((time_end - time_start) / interval_seconds AS BIGINT))) AS i
        FROM good WHERE feed = 'forecast' AND run_id IN (SELECT run_id FROM runs))
),
a AS (
  SELECT location_id, run_id, (to_timestamp(time_start + i * interval_seconds) AT TIME ZONE timezone) AS date,
    CASE WHEN isnan(series[list_position(variables, 'pm10')][i + 1]) THEN NULL ELSE series[list_position(variables, 'pm10')][i + 1] END AS pm10, CASE WHEN isnan(series[list_position(variables, 'pm2_5')][i + 1]) THEN NULL ELSE series[list_position(variables, 'pm2_5')][i + 1] END AS pm2_5, CASE WHEN isnan(series[list_position(variables, 'carbon_monoxide')][i + 1]) THEN NULL ELSE series[list_position(variables, 'carbon_monoxide')][i + 1] END AS carbon_monoxide, CASE WHEN isnan(series[list_position(variables, 'ozone')][i + 1]) THEN NULL ELSE series[list_position(variables, 'ozone')][i + 1] END AS ozone, CASE WHEN isnan(series[list_position(variables, 'nitrogen_dioxide')][i + 1]) THEN NULL ELSE series[list_position(variables, 'nitrogen_dioxide')][i + 1] END AS nitrogen_dioxide, CASE WHEN isnan(series[list_position(variables, 'sulphur_dioxide')][i + 1]) THEN NULL ELSE series[list_position(variables, 'sulphur_dioxide')][i + 1] END AS sulphur_dioxide, CASE WHEN isnan(series[list_position(variables, 'us_aqi')][i + 1]) THEN NULL ELSE series[list_position(variables, 'us_aqi')][i + 1] END AS us_aqi, CASE WHEN isnan(series[list_position(variables, 'us_aqi_pm2_5')][i + 1]) THEN NULL ELSE series[list_position(variables, 'us_aqi_pm2_5')][i + 1] END AS us_aqi_pm2_5, CASE WHEN isnan(series[list_position(variables, 'us_aqi_pm10')][i + 1]) THEN NULL ELSE series[list_position(variables, 'us_aqi_pm10')][i + 1] END AS us_aqi_pm10, CASE WHEN isnan(series[list_position(variables, 'us_aqi_nitrogen_dioxide')][i + 1]) THEN NULL ELSE series[list_position(variables, 'us_aqi_nitrogen_dioxide')][i + 1] END AS us_aqi_nitrogen_dioxide, CASE WHEN isnan(series[list_position(variables, 'us_aqi_carbon_monoxide')][i + 1]) THEN NULL ELSE series[list_position(variables, 'us_aqi_carbon_monoxide')][i + 1] END AS us_aqi_carbon_monoxide, CASE WHEN isnan(series[list_position(variables, 'us_aqi_ozone')][i + 1]) THEN NULL ELSE series[list_position(variables, 'us_aqi_ozone')][i + 1] END AS us_aqi_ozone, CASE WHEN isnan(series[list_position(variables, 'us_aqi_sulphur_dioxide')][i + 1]) THEN NULL ELSE series[list_position(variables, 'us_aqi_sulphur_dioxide')][i + 1] END AS us_aqi_sulphur_dioxide, CASE WHEN isnan(series[list_position(variables, 'grass_pollen')][i + 1]) THEN NULL ELSE series[list_position(variables, 'grass_pollen')][i + 1] END AS grass_pollen, CASE WHEN isnan(series[list_position(variables, 'ragweed_pollen')][i + 1]) THEN NULL ELSE series[list_position(variables, 'ragweed_pollen')][i + 1] END AS ragweed_pollen, CASE WHEN isnan(series[list_position(variables, 'olive_pollen')][i + 1]) THEN NULL ELSE series[list_position(variables, 'olive_pollen')][i + 1] END AS olive_pollen, CASE WHEN isnan(series[list_position(variables, 'mugwort_pollen')][i + 1]) THEN NULL ELSE series[list_position(variables, 'mugwort_pollen')][i + 1] END AS mugwort_pollen, CASE WHEN isnan(series[list_position(variables, 'birch_pollen')][i + 1]) THEN NULL ELSE series[list_position(variables, 'birch_pollen')][i + 1] END AS birch_pollen, CASE WHEN isnan(series[list_position(variables, 'alder_pollen')][i + 1]) THEN NULL ELSE series[list_position(variables, 'alder_pollen')][i + 1] END AS alder_pollen
  FROM (SELECT *, unnest(range(0, CAST((time_end - time_start) / interval_seconds AS BIGINT))) AS i
        FROM good WHERE feed = 'air_quality' AND run_id IN (SELECT run_id FROM runs))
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
),
d AS (SELECT DISTINCT * FROM f),
e AS (
SELECT location_id,
  run_id,
  date,
  coalesce(last_value(temperature_2m IGNORE NULLS) OVER wr, first_value(temperature_2m IGNORE NULLS) OVER wa) AS temperature_2m,
  coalesce(last_value(relative_humidity_2m IGNORE NULLS) OVER wr, first_value(relative_humidity_2m IGNORE NULLS) OVER wa) AS relative_humidity_2m,
  coalesce(last_value(precipitation_probability IGNORE NULLS) OVER wr, first_value(precipitation_probability IGNORE NULLS) OVER wa) AS precipitation_probability,
  coalesce(last_value(precipitation IGNORE NULLS) OVER wr, first_value(precipitation IGNORE NULLS) OVER wa) AS precipitation,
  coalesce(last_value(wind_speed_10m IGNORE NULLS) OVER wr, first_value(wind_speed_10m IGNORE NULLS) OVER wa) AS wind_speed_10m,
  coalesce(last_value(soil_temperature_0cm IGNORE NULLS) OVER wr, first_value(soil_temperature_0cm IGNORE NULLS) OVER wa) AS soil_temperature_0cm,
  coalesce(last_value(soil_moisture_0_to_1cm IGNORE NULLS) OVER wr, first_value(soil_moisture_0_to_1cm IGNORE NULLS) OVER wa) AS soil_moisture_0_to_1cm,
  coalesce(last_value(pm10 IGNORE NULLS) OVER wr, first_value(pm10 IGNORE NULLS) OVER wa) AS pm10,
  coalesce(last_value(pm2_5 IGNORE NULLS) OVER wr, first_value(pm2_5 IGNORE NULLS) OVER wa) AS pm2_5,
  coalesce(last_value(carbon_monoxide IGNORE NULLS) OVER wr, first_value(carbon_monoxide IGNORE NULLS) OVER wa) AS carbon_monoxide,
  coalesce(last_value(ozone IGNORE NULLS) OVER wr, first_value(ozone IGNORE NULLS) OVER wa) AS ozone,
  coalesce(last_value(nitrogen_dioxide IGNORE NULLS) OVER wr, first_value(nitrogen_dioxide IGNORE NULLS) OVER wa) AS nitrogen_dioxide,
  coalesce(last_value(sulphur_dioxide IGNORE NULLS) OVER wr, first_value(sulphur_dioxide IGNORE NULLS) OVER wa) AS sulphur_dioxide,
  coalesce(last_value(us_aqi IGNORE NULLS) OVER wr, first_value(us_aqi IGNORE NULLS) OVER wa) AS us_aqi,
  coalesce(last_value(us_aqi_pm2_5 IGNORE NULLS) OVER wr, first_value(us_aqi_pm2_5 IGNORE NULLS) OVER wa) AS us_aqi_pm2_5,
  coalesce(last_value(us_aqi_pm10 IGNORE NULLS) OVER wr, first_value(us_aqi_pm10 IGNORE NULLS) OVER wa) AS us_aqi_pm10,
  coalesce(last_value(us_aqi_nitrogen_dioxide IGNORE NULLS) OVER wr, first_value(us_aqi_nitrogen_dioxide IGNORE NULLS) OVER wa) AS us_aqi_nitrogen_dioxide,
  coalesce(last_value(us_aqi_carbon_monoxide IGNORE NULLS) OVER wr, first_value(us_aqi_carbon_monoxide IGNORE NULLS) OVER wa) AS us_aqi_carbon_monoxide,
  coalesce(last_value(us_aqi_ozone IGNORE NULLS) OVER wr, first_value(us_aqi_ozone IGNORE NULLS) OVER wa) AS us_aqi_ozone,
  coalesce(last_value(us_aqi_sulphur_dioxide IGNORE NULLS) OVER wr, first_value(us_aqi_sulphur_dioxide IGNORE NULLS) OVER wa) AS us_aqi_sulphur_dioxide,
  coalesce(last_value(grass_pollen IGNORE NULLS) OVER wr, first_value(grass_pollen IGNORE NULLS) OVER wa) AS grass_pollen,
  coalesce(last_value(ragweed_pollen IGNORE NULLS) OVER wr, first_value(ragweed_pollen IGNORE NULLS) OVER wa) AS ragweed_pollen,
  coalesce(last_value(olive_pollen IGNORE NULLS) OVER wr, first_value(olive_pollen IGNORE NULLS) OVER wa) AS olive_pollen,
  coalesce(last_value(mugwort_pollen IGNORE NULLS) OVER wr, first_value(mugwort_pollen IGNORE NULLS) OVER wa) AS mugwort_pollen,
  coalesce(last_value(birch_pollen IGNORE NULLS) OVER wr, first_value(birch_pollen IGNORE NULLS) OVER wa) AS birch_pollen,
  coalesce(last_value(alder_pollen IGNORE NULLS) OVER wr, first_value(alder_pollen IGNORE NULLS) OVER wa) AS alder_pollen,
  coalesce(last_value(planting_readiness IGNORE NULLS) OVER wr, first_value(planting_readiness IGNORE NULLS) OVER wa) AS planting_readiness,
  coalesce(last_value(allergy_risk IGNORE NULLS) OVER wr, first_value(allergy_risk IGNORE NULLS) OVER wa) AS allergy_risk,
  high_wind_flag,
  rain_expected_flag,
  soil_too_wet_flag,
  poor_air_quality_flag,
  high_pollen_flag,
  heat_stress_flag,
  respiratory_risk_flag,
  best_overall_day_flag
FROM d
WINDOW wr AS (PARTITION BY location_id, run_id ORDER BY date ASC NULLS FIRST, temperature_2m ASC NULLS FIRST, relative_humidity_2m ASC NULLS FIRST, precipitation_probability ASC NULLS FIRST, precipitation ASC NULLS FIRST, wind_speed_10m ASC NULLS FIRST, soil_temperature_0cm ASC NULLS FIRST, soil_moisture_0_to_1cm ASC NULLS FIRST, pm10 ASC NULLS FIRST, pm2_5 ASC NULLS FIRST, carbon_monoxide ASC NULLS FIRST, ozone ASC NULLS FIRST, nitrogen_dioxide ASC NULLS FIRST, sulphur_dioxide ASC NULLS FIRST, us_aqi ASC NULLS FIRST, us_aqi_pm2_5 ASC NULLS FIRST, us_aqi_pm10 ASC NULLS FIRST, us_aqi_nitrogen_dioxide ASC NULLS FIRST, us_aqi_carbon_monoxide ASC NULLS FIRST, us_aqi_ozone ASC NULLS FIRST, us_aqi_sulphur_dioxide ASC NULLS FIRST, grass_pollen ASC NULLS FIRST, ragweed_pollen ASC NULLS FIRST, olive_pollen ASC NULLS FIRST, mugwort_pollen ASC NULLS FIRST, birch_pollen ASC NULLS FIRST, alder_pollen ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
  wa AS (PARTITION BY location_id, run_id ORDER BY date ASC NULLS FIRST, temperature_2m ASC NULLS FIRST, relative_humidity_2m ASC NULLS FIRST, precipitation_probability ASC NULLS FIRST, precipitation ASC NULLS FIRST, wind_speed_10m ASC NULLS FIRST, soil_temperature_0cm ASC NULLS FIRST, soil_moisture_0_to_1cm ASC NULLS FIRST, pm10 ASC NULLS FIRST, pm2_5 ASC NULLS FIRST, carbon_monoxide ASC NULLS FIRST, ozone ASC NULLS FIRST, nitrogen_dioxide ASC NULLS FIRST, sulphur_dioxide ASC NULLS FIRST, us_aqi ASC NULLS FIRST, us_aqi_pm2_5 ASC NULLS FIRST, us_aqi_pm10 ASC NULLS FIRST, us_aqi_nitrogen_dioxide ASC NULLS FIRST, us_aqi_carbon_monoxide ASC NULLS FIRST, us_aqi_ozone ASC NULLS FIRST, us_aqi_sulphur_dioxide ASC NULLS FIRST, grass_pollen ASC NULLS FIRST, ragweed_pollen ASC NULLS FIRST, olive_pollen ASC NULLS FIRST, mugwort_pollen ASC NULLS FIRST, birch_pollen ASC NULLS FIRST, alder_pollen ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING),
  wd AS (PARTITION BY location_id, run_id ORDER BY date DESC NULLS LAST, temperature_2m DESC NULLS LAST, relative_humidity_2m DESC NULLS LAST, precipitation_probability DESC NULLS LAST, precipitation DESC NULLS LAST, wind_speed_10m DESC NULLS LAST, soil_temperature_0cm DESC NULLS LAST, soil_moisture_0_to_1cm DESC NULLS LAST, pm10 DESC NULLS LAST, pm2_5 DESC NULLS LAST, carbon_monoxide DESC NULLS LAST, ozone DESC NULLS LAST, nitrogen_dioxide DESC NULLS LAST, sulphur_dioxide DESC NULLS LAST, us_aqi DESC NULLS LAST, us_aqi_pm2_5 DESC NULLS LAST, us_aqi_pm10 DESC NULLS LAST, us_aqi_nitrogen_dioxide DESC NULLS LAST, us_aqi_carbon_monoxide DESC NULLS LAST, us_aqi_ozone DESC NULLS LAST, us_aqi_sulphur_dioxide DESC NULLS LAST, grass_pollen DESC NULLS LAST, ragweed_pollen DESC NULLS LAST, olive_pollen DESC NULLS LAST, mugwort_pollen DESC NULLS LAST, birch_pollen DESC NULLS LAST, alder_pollen DESC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT * FROM e
