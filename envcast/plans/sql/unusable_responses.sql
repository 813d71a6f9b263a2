SELECT * FROM (
  SELECT response_id, run_id, location_id, feed, CASE WHEN error IS NOT NULL THEN 'fetch_error'
    WHEN time_start IS NULL OR time_end IS NULL OR interval_seconds IS NULL OR interval_seconds <= 0 OR time_end <= time_start THEN 'bad_window'
    WHEN series IS NULL OR len(series) < len(variables)
      OR len(list_filter(series, lambda x: x IS NULL OR len(x) * interval_seconds <> time_end - time_start)) > 0 THEN 'length_mismatch'
  END AS reason, error AS message FROM forecast_responses)
WHERE reason IS NOT NULL
