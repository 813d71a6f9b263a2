WITH h AS (SELECT file_name, list_transform(string_split(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END, ','), lambda x: regexp_replace(regexp_replace(lower(regexp_replace(x, '^\s+|\s+$', '', 'g')), '[ -]', '_', 'g'), '_{2,}', '_', 'g')) AS names
  FROM csv_export_lines WHERE line_no = 1),
d_weather_soil AS (
  SELECT l.file_name, l.line_no, string_split(l.line, ',') AS f, h.names,
    CAST(regexp_extract(l.file_name, 'location_id=([0-9]+)', 1) AS BIGINT) AS location_id,
    regexp_extract(l.file_name, '([^/]+)\.csv$', 1) AS export
  FROM csv_export_lines l LEFT JOIN h ON l.file_name = h.file_name
  WHERE l.line_no >= 2 AND starts_with(l.file_name, 'exports/weather_soil/')
),
r_weather_soil AS (
  SELECT location_id, export, CASE WHEN regexp_full_match(substr(f[1], 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(f[1], 1, 19), '%Y-%m-%d %H:%M:%S') END AS date,
    CASE WHEN list_position(names, 'temperature_2m') > 0 THEN CASE WHEN regexp_full_match(trim(f[list_position(names, 'temperature_2m')]), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(f[list_position(names, 'temperature_2m')]) AS DOUBLE) END END AS temperature_2m,
    CASE WHEN list_position(names, 'relative_humidity_2m') > 0 THEN CASE WHEN regexp_full_match(trim(f[list_position(names, 'relative_humidity_2m')]), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(f[list_position(names, 'relative_humidity_2m')]) AS DOUBLE) END END AS relative_humidity_2m,
    CASE WHEN list_position(names, 'precipitation_probability') > 0 THEN CASE WHEN regexp_full_match(trim(f[list_position(names, 'precipitation_probability')]), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(f[list_position(names, 'precipitation_probability')]) AS DOUBLE) END END AS precipitation_probability,
    CASE WHEN list_position(names, 'precipitation') > 0 THEN CASE WHEN regexp_full_match(trim(f[list_position(names, 'precipitation')]), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(f[list_position(names, 'precipitation')]) AS DOUBLE) END END AS precipitation,
    CASE WHEN list_position(names, 'wind_speed_10m') > 0 THEN CASE WHEN regexp_full_match(trim(f[list_position(names, 'wind_speed_10m')]), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(f[list_position(names, 'wind_speed_10m')]) AS DOUBLE) END END AS wind_speed_10m,
    CASE WHEN list_position(names, 'soil_temperature_0cm') > 0 THEN CASE WHEN regexp_full_match(trim(f[list_position(names, 'soil_temperature_0cm')]), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(f[list_position(names, 'soil_temperature_0cm')]) AS DOUBLE) END END AS soil_temperature_0cm,
    CASE WHEN list_position(names, 'soil_moisture_0_to_1cm') > 0 THEN CASE WHEN regexp_full_match(trim(f[list_position(names, 'soil_moisture_0_to_1cm')]), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(f[list_position(names, 'soil_moisture_0_to_1cm')]) AS DOUBLE) END END AS soil_moisture_0_to_1cm
  FROM d_weather_soil
  WHERE names IS NOT NULL AND len(f) <= len(names)
),
d_air_quality_pollen AS (
  SELECT l.file_name, l.line_no, string_split(l.line, ',') AS f, h.names,
    CAST(regexp_extract(l.file_name, 'location_id=([0-9]+)', 1) AS BIGINT) AS location_id,
    regexp_extract(l.file_name, '([^/]+)\.csv$', 1) AS export
  FROM csv_export_lines l LEFT JOIN h ON l.file_name = h.file_name
  WHERE l.line_no >= 2 AND starts_with(l.file_name, 'exports/air_quality_pollen/')
),
r_air_quality_pollen AS (
  SELECT location_id, export, CASE WHEN regexp_full_match(substr(f[1], 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(f[1], 1, 19), '%Y-%m-%d %H:%M:%S') END AS date,
    CASE WHEN list_position(names, 'pm10') > 0 THEN CASE WHEN regexp_full_match(trim(f[list_position(names, 'pm10')]), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(f[list_position(names, 'pm10')]) AS DOUBLE) END END AS pm10,
    CASE WHEN list_position(names, 'pm2_5') > 0 THEN CASE WHEN regexp_full_match(trim(f[list_position(names, 'pm2_5')]), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(f[list_position(names, 'pm2_5')]) AS DOUBLE) END END AS pm2_5,
    CASE WHEN list_position(names, 'carbon_monoxide') > 0 THEN CASE WHEN regexp_full_match(trim(f[list_position(names, 'carbon_monoxide')]), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(f[list_position(names, 'carbon_monoxide')]) AS DOUBLE) END END AS carbon_monoxide,
    CASE WHEN list_position(names, 'ozone') > 0 THEN CASE WHEN regexp_full_match(trim(f[list_position(names, 'ozone')]), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(f[list_position(names, 'ozone')]) AS DOUBLE) END END AS ozone,
    CASE WHEN list_position(names, 'nitrogen_dioxide') > 0 THEN CASE WHEN regexp_full_match(trim(f[list_position(names, 'nitrogen_dioxide')]), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(f[list_position(names, 'nitrogen_dioxide')]) AS DOUBLE) END END AS nitrogen_dioxide,
    CASE WHEN list_position(names, 'sulphur_dioxide') > 0 THEN CASE WHEN regexp_full_match(trim(f[list_position(names, 'sulphur_dioxide')]), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(f[list_position(names, 'sulphur_dioxide')]) AS DOUBLE) END END AS sulphur_dioxide,
    CASE WHEN list_position(names, 'us_aqi') > 0 THEN CASE WHEN regexp_full_match(trim(f[list_position(names, 'us_aqi')]), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(f[list_position(names, 'us_aqi')]) AS DOUBLE) END END AS us_aqi,
    CASE WHEN list_position(names, 'us_aqi_pm2_5') > 0 THEN CASE WHEN regexp_full_match(trim(f[list_position(names, 'us_aqi_pm2_5')]), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(f[list_position(names, 'us_aqi_pm2_5')]) AS DOUBLE) END END AS us_aqi_pm2_5,
    CASE WHEN list_position(names, 'us_aqi_pm10') > 0 THEN CASE WHEN regexp_full_match(trim(f[list_position(names, 'us_aqi_pm10')]), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(f[list_position(names, 'us_aqi_pm10')]) AS DOUBLE) END END AS us_aqi_pm10,
    CASE WHEN list_position(names, 'us_aqi_nitrogen_dioxide') > 0 THEN CASE WHEN regexp_full_match(trim(f[list_position(names, 'us_aqi_nitrogen_dioxide')]), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(f[list_position(names, 'us_aqi_nitrogen_dioxide')]) AS DOUBLE) END END AS us_aqi_nitrogen_dioxide,
    CASE WHEN list_position(names, 'us_aqi_carbon_monoxide') > 0 THEN CASE WHEN regexp_full_match(trim(f[list_position(names, 'us_aqi_carbon_monoxide')]), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(f[list_position(names, 'us_aqi_carbon_monoxide')]) AS DOUBLE) END END AS us_aqi_carbon_monoxide,
    CASE WHEN list_position(names, 'us_aqi_ozone') > 0 THEN CASE WHEN regexp_full_match(trim(f[list_position(names, 'us_aqi_ozone')]), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(f[list_position(names, 'us_aqi_ozone')]) AS DOUBLE) END END AS us_aqi_ozone,
    CASE WHEN list_position(names, 'us_aqi_sulphur_dioxide') > 0 THEN CASE WHEN regexp_full_match(trim(f[list_position(names, 'us_aqi_sulphur_dioxide')]), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(f[list_position(names, 'us_aqi_sulphur_dioxide')]) AS DOUBLE) END END AS us_aqi_sulphur_dioxide,
    CASE WHEN list_position(names, 'grass_pollen') > 0 THEN CASE WHEN regexp_full_match(trim(f[list_position(names, 'grass_pollen')]), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(f[list_position(names, 'grass_pollen')]) AS DOUBLE) END END AS grass_pollen,
    CASE WHEN list_position(names, 'ragweed_pollen') > 0 THEN CASE WHEN regexp_full_match(trim(f[list_position(names, 'ragweed_pollen')]), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(f[list_position(names, 'ragweed_pollen')]) AS DOUBLE) END END AS ragweed_pollen,
    CASE WHEN list_position(names, 'olive_pollen') > 0 THEN CASE WHEN regexp_full_match(trim(f[list_position(names, 'olive_pollen')]), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(f[list_position(names, 'olive_pollen')]) AS DOUBLE) END END AS olive_pollen,
    CASE WHEN list_position(names, 'mugwort_pollen') > 0 THEN CASE WHEN regexp_full_match(trim(f[list_position(names, 'mugwort_pollen')]), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(f[list_position(names, 'mugwort_pollen')]) AS DOUBLE) END END AS mugwort_pollen,
    CASE WHEN list_position(names, 'birch_pollen') > 0 THEN CASE WHEN regexp_full_match(trim(f[list_position(names, 'birch_pollen')]), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(f[list_position(names, 'birch_pollen')]) AS DOUBLE) END END AS birch_pollen,
    CASE WHEN list_position(names, 'alder_pollen') > 0 THEN CASE WHEN regexp_full_match(trim(f[list_position(names, 'alder_pollen')]), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(f[list_position(names, 'alder_pollen')]) AS DOUBLE) END END AS alder_pollen
  FROM d_air_quality_pollen
  WHERE names IS NOT NULL AND len(f) <= len(names)
),
m AS (SELECT w.location_id, w.export, w.date, w.temperature_2m, w.relative_humidity_2m, w.precipitation_probability, w.precipitation, w.wind_speed_10m, w.soil_temperature_0cm, w.soil_moisture_0_to_1cm, a.pm10, a.pm2_5, a.carbon_monoxide, a.ozone, a.nitrogen_dioxide, a.sulphur_dioxide, a.us_aqi, a.us_aqi_pm2_5, a.us_aqi_pm10, a.us_aqi_nitrogen_dioxide, a.us_aqi_carbon_monoxide, a.us_aqi_ozone, a.us_aqi_sulphur_dioxide, a.grass_pollen, a.ragweed_pollen, a.olive_pollen, a.mugwort_pollen, a.birch_pollen, a.alder_pollen
  FROM r_weather_soil w JOIN r_air_quality_pollen a ON w.location_id = a.location_id AND w.export = a.export AND w.date = a.date
  WHERE w.date IS NOT NULL),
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
  SELECT location_id, export, date, temperature_2m, relative_humidity_2m, precipitation_probability, precipitation, wind_speed_10m, soil_temperature_0cm, soil_moisture_0_to_1cm, pm10, pm2_5, carbon_monoxide, ozone, nitrogen_dioxide, sulphur_dioxide, us_aqi, us_aqi_pm2_5, us_aqi_pm10, us_aqi_nitrogen_dioxide, us_aqi_carbon_monoxide, us_aqi_ozone, us_aqi_sulphur_dioxide, grass_pollen, ragweed_pollen, olive_pollen, mugwort_pollen, birch_pollen, alder_pollen, planting_readiness, allergy_risk,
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
SELECT * FROM f
