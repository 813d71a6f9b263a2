SELECT 'weather_hourly' AS table_name, run_id, min(location_id) AS location_id,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(fetched_at) > 86400000000) AS late_rows,
  CAST(floor(max(epoch_us(ingested_at) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM weather_hourly GROUP BY run_id
HAVING count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(fetched_at) > 86400000000) > 0
UNION ALL
SELECT 'air_hourly' AS table_name, run_id, min(location_id) AS location_id,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(fetched_at) > 86400000000) AS late_rows,
  CAST(floor(max(epoch_us(ingested_at) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM air_hourly GROUP BY run_id
HAVING count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(fetched_at) > 86400000000) > 0
