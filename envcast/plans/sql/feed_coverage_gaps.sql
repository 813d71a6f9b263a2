WITH wh AS (SELECT DISTINCT location_id, run_id, date, utc_offset_seconds FROM weather_hourly),
ah AS (SELECT DISTINCT location_id, run_id, date, utc_offset_seconds FROM air_hourly)
SELECT location_id, run_id, date, utc_offset_seconds, 'air' AS missing_from FROM (SELECT * FROM wh EXCEPT SELECT * FROM ah)
UNION ALL
SELECT location_id, run_id, date, utc_offset_seconds, 'weather' AS missing_from FROM (SELECT * FROM ah EXCEPT SELECT * FROM wh)
