SELECT 'weather_hourly' AS table_name, run_id, date, utc_offset_seconds, count(*) AS occurrences FROM weather_hourly
GROUP BY run_id, date, utc_offset_seconds HAVING count(*) > 1 OR run_id IS NULL OR date IS NULL OR utc_offset_seconds IS NULL
UNION ALL
SELECT 'air_hourly' AS table_name, run_id, date, utc_offset_seconds, count(*) AS occurrences FROM air_hourly
GROUP BY run_id, date, utc_offset_seconds HAVING count(*) > 1 OR run_id IS NULL OR date IS NULL OR utc_offset_seconds IS NULL
