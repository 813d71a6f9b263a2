WITH good AS (SELECT * FROM forecast_responses WHERE (CASE WHEN error IS NOT NULL THEN 'fetch_error'
    WHEN time_start IS NULL OR time_end IS NULL OR interval_seconds IS NULL OR interval_seconds <= 0 OR time_end <= time_start THEN 'bad_window'
    WHEN series IS NULL OR len(series) < len(variables)
      OR len(list_filter(series, lambda x: x IS NULL OR len(x) * interval_seconds <> time_end - time_start)) > 0 THEN 'length_mismatch'
  END) IS NULL),
x AS (SELECT *, unnest(range(0, CAST((time_end - time_start) / interval_seconds AS BIGINT))) AS i FROM good WHERE feed = 'forecast')
SELECT response_id, run_id, location_id, to_timestamp(time_start + i * interval_seconds) AS time_utc,
  (to_timestamp(time_start + i * interval_seconds) AT TIME ZONE timezone) AS date,
  CASE WHEN isnan(series[list_position(variables, 'temperature_2m')][i + 1]) THEN NULL ELSE series[list_position(variables, 'temperature_2m')][i + 1] END AS temperature_2m,
  CASE WHEN isnan(series[list_position(variables, 'relative_humidity_2m')][i + 1]) THEN NULL ELSE series[list_position(variables, 'relative_humidity_2m')][i + 1] END AS relative_humidity_2m,
  CASE WHEN isnan(series[list_position(variables, 'precipitation_probability')][i + 1]) THEN NULL ELSE series[list_position(variables, 'precipitation_probability')][i + 1] END AS precipitation_probability,
  CASE WHEN isnan(series[list_position(variables, 'precipitation')][i + 1]) THEN NULL ELSE series[list_position(variables, 'precipitation')][i + 1] END AS precipitation,
  CASE WHEN isnan(series[list_position(variables, 'wind_speed_10m')][i + 1]) THEN NULL ELSE series[list_position(variables, 'wind_speed_10m')][i + 1] END AS wind_speed_10m,
  CASE WHEN isnan(series[list_position(variables, 'soil_temperature_0cm')][i + 1]) THEN NULL ELSE series[list_position(variables, 'soil_temperature_0cm')][i + 1] END AS soil_temperature_0cm,
  CASE WHEN isnan(series[list_position(variables, 'soil_moisture_0_to_1cm')][i + 1]) THEN NULL ELSE series[list_position(variables, 'soil_moisture_0_to_1cm')][i + 1] END AS soil_moisture_0_to_1cm
FROM x
