WITH
fetched AS (SELECT DISTINCT location_id, run_id, date, utc_offset_seconds, fetched_at FROM weather_hourly),
hours AS (SELECT * FROM {matched_scored_hours} JOIN fetched USING (location_id, run_id, date, utc_offset_seconds)),
flags AS (
  UNPIVOT (SELECT location_id, run_id, date, utc_offset_seconds, fetched_at, high_wind_flag, rain_expected_flag, soil_too_wet_flag, poor_air_quality_flag, high_pollen_flag, heat_stress_flag, respiratory_risk_flag, best_overall_day_flag FROM hours)
  ON high_wind_flag, rain_expected_flag, soil_too_wet_flag, poor_air_quality_flag, high_pollen_flag, heat_stress_flag, respiratory_risk_flag, best_overall_day_flag INTO NAME flag VALUE value
),
compared AS (
  SELECT *, lag(run_id) OVER fetches AS previous_run_id, value - lag(value) OVER fetches AS step
  FROM flags WINDOW fetches AS (PARTITION BY location_id, date, utc_offset_seconds, flag ORDER BY fetched_at, run_id)
)
SELECT location_id, date, utc_offset_seconds, run_id, flag, previous_run_id, CASE step WHEN 1 THEN 'raised' ELSE 'cleared' END AS change
FROM compared WHERE step <> 0
