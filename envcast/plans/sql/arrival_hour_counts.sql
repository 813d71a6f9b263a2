WITH x AS (
  SELECT 'weather_hourly' AS table_name, run_id, fetched_at, ingested_at FROM weather_hourly
  UNION ALL SELECT 'air_hourly', run_id, fetched_at, ingested_at FROM air_hourly)
SELECT table_name, to_timestamp(floor(epoch(ingested_at) / 3600) * 3600) AS window_start, count(*) AS rows,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(fetched_at) > 86400000000) AS late_rows, count(DISTINCT run_id) AS runs
FROM x GROUP BY 1, 2
