WITH
runs AS (SELECT location_id, run_id, min(fetched_at) AS fetched_at FROM forecast_responses GROUP BY location_id, run_id),
good AS (SELECT location_id, run_id, feed FROM forecast_responses WHERE response_id NOT IN (SELECT response_id FROM {unusable_responses})),
asked AS (SELECT feed, any_value(variables) AS variables, any_value(temperature_unit) AS temperature_unit, any_value(wind_speed_unit) AS wind_speed_unit,
  any_value(precipitation_unit) AS precipitation_unit, any_value(domains) AS domains FROM {source_requests} GROUP BY feed),
placed AS (
  SELECT r.location_id, r.run_id, a.*, l.latitude, l.longitude, CAST((r.fetched_at AT TIME ZONE l.timezone) AS DATE) AS start_date
  FROM runs r JOIN locations l USING (location_id) CROSS JOIN asked a
),
dated AS (SELECT *, CASE feed WHEN 'air_quality' THEN least(start_date + 7, DATE '2026-06-05') ELSE start_date + 7 END AS end_date FROM placed)
SELECT location_id, run_id, feed, latitude, longitude, variables, 'auto' AS timezone, temperature_unit, wind_speed_unit, precipitation_unit, domains, start_date, end_date
FROM dated ANTI JOIN good USING (location_id, run_id, feed) WHERE end_date >= start_date
