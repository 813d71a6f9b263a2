SELECT location_id, run_id, date, count(DISTINCT utc_offset_seconds) AS offsets, min(utc_offset_seconds) AS min_offset, max(utc_offset_seconds) AS max_offset
FROM weather_hourly GROUP BY location_id, run_id, date HAVING count(DISTINCT utc_offset_seconds) >= 2
