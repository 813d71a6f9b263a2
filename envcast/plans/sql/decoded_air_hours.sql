WITH good AS (SELECT * FROM forecast_responses WHERE (CASE WHEN error IS NOT NULL THEN 'fetch_error'
    WHEN time_start IS NULL OR time_end IS NULL OR interval_seconds IS NULL OR interval_seconds <= 0 OR time_end <= time_start THEN 'bad_window'
    WHEN series IS NULL OR len(series) < len(variables)
      OR len(list_filter(series, lambda x: x IS NULL OR len(x) * interval_seconds <> time_end - time_start)) > 0 THEN 'length_mismatch'
  END) IS NULL),
x AS (SELECT *, unnest(range(0, CAST((time_end - time_start) / interval_seconds AS BIGINT))) AS i FROM good WHERE feed = 'air_quality')
SELECT response_id, run_id, location_id, to_timestamp(time_start + i * interval_seconds) AS time_utc,
  (to_timestamp(time_start + i * interval_seconds) AT TIME ZONE timezone) AS date,
  CASE WHEN isnan(series[list_position(variables, 'pm10')][i + 1]) THEN NULL ELSE series[list_position(variables, 'pm10')][i + 1] END AS pm10,
  CASE WHEN isnan(series[list_position(variables, 'pm2_5')][i + 1]) THEN NULL ELSE series[list_position(variables, 'pm2_5')][i + 1] END AS pm2_5,
  CASE WHEN isnan(series[list_position(variables, 'carbon_monoxide')][i + 1]) THEN NULL ELSE series[list_position(variables, 'carbon_monoxide')][i + 1] END AS carbon_monoxide,
  CASE WHEN isnan(series[list_position(variables, 'ozone')][i + 1]) THEN NULL ELSE series[list_position(variables, 'ozone')][i + 1] END AS ozone,
  CASE WHEN isnan(series[list_position(variables, 'nitrogen_dioxide')][i + 1]) THEN NULL ELSE series[list_position(variables, 'nitrogen_dioxide')][i + 1] END AS nitrogen_dioxide,
  CASE WHEN isnan(series[list_position(variables, 'sulphur_dioxide')][i + 1]) THEN NULL ELSE series[list_position(variables, 'sulphur_dioxide')][i + 1] END AS sulphur_dioxide,
  CASE WHEN isnan(series[list_position(variables, 'us_aqi')][i + 1]) THEN NULL ELSE series[list_position(variables, 'us_aqi')][i + 1] END AS us_aqi,
  CASE WHEN isnan(series[list_position(variables, 'us_aqi_pm2_5')][i + 1]) THEN NULL ELSE series[list_position(variables, 'us_aqi_pm2_5')][i + 1] END AS us_aqi_pm2_5,
  CASE WHEN isnan(series[list_position(variables, 'us_aqi_pm10')][i + 1]) THEN NULL ELSE series[list_position(variables, 'us_aqi_pm10')][i + 1] END AS us_aqi_pm10,
  CASE WHEN isnan(series[list_position(variables, 'us_aqi_nitrogen_dioxide')][i + 1]) THEN NULL ELSE series[list_position(variables, 'us_aqi_nitrogen_dioxide')][i + 1] END AS us_aqi_nitrogen_dioxide,
  CASE WHEN isnan(series[list_position(variables, 'us_aqi_carbon_monoxide')][i + 1]) THEN NULL ELSE series[list_position(variables, 'us_aqi_carbon_monoxide')][i + 1] END AS us_aqi_carbon_monoxide,
  CASE WHEN isnan(series[list_position(variables, 'us_aqi_ozone')][i + 1]) THEN NULL ELSE series[list_position(variables, 'us_aqi_ozone')][i + 1] END AS us_aqi_ozone,
  CASE WHEN isnan(series[list_position(variables, 'us_aqi_sulphur_dioxide')][i + 1]) THEN NULL ELSE series[list_position(variables, 'us_aqi_sulphur_dioxide')][i + 1] END AS us_aqi_sulphur_dioxide,
  CASE WHEN isnan(series[list_position(variables, 'grass_pollen')][i + 1]) THEN NULL ELSE series[list_position(variables, 'grass_pollen')][i + 1] END AS grass_pollen,
  CASE WHEN isnan(series[list_position(variables, 'ragweed_pollen')][i + 1]) THEN NULL ELSE series[list_position(variables, 'ragweed_pollen')][i + 1] END AS ragweed_pollen,
  CASE WHEN isnan(series[list_position(variables, 'olive_pollen')][i + 1]) THEN NULL ELSE series[list_position(variables, 'olive_pollen')][i + 1] END AS olive_pollen,
  CASE WHEN isnan(series[list_position(variables, 'mugwort_pollen')][i + 1]) THEN NULL ELSE series[list_position(variables, 'mugwort_pollen')][i + 1] END AS mugwort_pollen,
  CASE WHEN isnan(series[list_position(variables, 'birch_pollen')][i + 1]) THEN NULL ELSE series[list_position(variables, 'birch_pollen')][i + 1] END AS birch_pollen,
  CASE WHEN isnan(series[list_position(variables, 'alder_pollen')][i + 1]) THEN NULL ELSE series[list_position(variables, 'alder_pollen')][i + 1] END AS alder_pollen
FROM x
