WITH good AS (SELECT * FROM forecast_responses WHERE (CASE WHEN error IS NOT NULL THEN 'fetch_error'
    WHEN time_start IS NULL OR time_end IS NULL OR interval_seconds IS NULL OR interval_seconds <= 0 OR time_end <= time_start THEN 'bad_window'
    WHEN series IS NULL OR len(series) < len(variables)
      OR len(list_filter(series, lambda x: x IS NULL OR len(x) * interval_seconds <> time_end - time_start)) > 0 THEN 'length_mismatch'
  END) IS NULL),
v AS (SELECT response_id, feed, time_start, interval_seconds, unnest(variables) AS variable, unnest(series[1:len(variables)]) AS vals FROM good),
x AS (SELECT response_id, feed, variable, time_start, interval_seconds, unnest(range(0, len(vals))) AS i, unnest(vals) AS value FROM v)
SELECT response_id, feed, variable, CAST(i AS INTEGER) AS position, to_timestamp(time_start + i * interval_seconds) AS time_utc,
  CASE WHEN isnan(value) THEN NULL ELSE value END AS value
FROM x
