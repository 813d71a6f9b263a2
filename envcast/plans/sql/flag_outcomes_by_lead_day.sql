WITH
fetched AS (SELECT DISTINCT location_id, run_id, date, utc_offset_seconds, fetched_at FROM weather_hourly),
hours AS (SELECT * FROM {matched_scored_hours} JOIN fetched USING (location_id, run_id, date, utc_offset_seconds)),
flags AS (
  UNPIVOT (SELECT location_id, run_id, date, utc_offset_seconds, fetched_at, high_wind_flag, rain_expected_flag, soil_too_wet_flag, poor_air_quality_flag, high_pollen_flag, heat_stress_flag, respiratory_risk_flag, best_overall_day_flag FROM hours)
  ON high_wind_flag, rain_expected_flag, soil_too_wet_flag, poor_air_quality_flag, high_pollen_flag, heat_stress_flag, respiratory_risk_flag, best_overall_day_flag INTO NAME flag VALUE value
),
placed AS (SELECT *, CAST(epoch(date) AS BIGINT) - utc_offset_seconds AS instant, epoch_us(fetched_at) AS fetched_us FROM flags),
freshest AS (
  SELECT location_id, instant, flag, max((fetched_us, run_id, date, value)) AS best
  FROM placed WHERE fetched_us <= instant * 1000000 GROUP BY ALL
),
compared AS (
  SELECT flag, CAST(floor((instant * 1000000 - fetched_us) / 86400000000) AS INTEGER) AS lead_day, value, best[4] AS truth
  FROM placed JOIN freshest USING (location_id, instant, flag)
  WHERE (fetched_us, run_id, date) <> (best[1], best[2], best[3])
)
SELECT flag, lead_day, count(*) FILTER (value = 1 AND truth = 1) AS hits, count(*) FILTER (value = 1 AND truth = 0) AS false_alarms,
  count(*) FILTER (value = 0 AND truth = 1) AS misses, count(*) FILTER (value = 0 AND truth = 0) AS correct_negatives
FROM compared GROUP BY flag, lead_day
