WITH
h AS (
  SELECT *, row_number() OVER () AS id
  FROM (SELECT DISTINCT ON (location_id, run_id, date, utc_offset_seconds) * FROM air_hourly)
  WHERE us_aqi > 100 AND NOT isnan(us_aqi)
),
indices AS (
  SELECT id, 'pm2_5' AS pollutant, us_aqi_pm2_5 AS value FROM h WHERE us_aqi_pm2_5 >= 0 AND NOT isnan(us_aqi_pm2_5)
  UNION ALL
  SELECT id, 'pm10' AS pollutant, us_aqi_pm10 AS value FROM h WHERE us_aqi_pm10 >= 0 AND NOT isnan(us_aqi_pm10)
  UNION ALL
  SELECT id, 'nitrogen_dioxide' AS pollutant, us_aqi_nitrogen_dioxide AS value FROM h WHERE us_aqi_nitrogen_dioxide >= 0 AND NOT isnan(us_aqi_nitrogen_dioxide)
  UNION ALL
  SELECT id, 'carbon_monoxide' AS pollutant, us_aqi_carbon_monoxide AS value FROM h WHERE us_aqi_carbon_monoxide >= 0 AND NOT isnan(us_aqi_carbon_monoxide)
  UNION ALL
  SELECT id, 'ozone' AS pollutant, us_aqi_ozone AS value FROM h WHERE us_aqi_ozone >= 0 AND NOT isnan(us_aqi_ozone)
  UNION ALL
  SELECT id, 'sulphur_dioxide' AS pollutant, us_aqi_sulphur_dioxide AS value FROM h WHERE us_aqi_sulphur_dioxide >= 0 AND NOT isnan(us_aqi_sulphur_dioxide)
),
cause AS (
  SELECT id, pollutant FROM indices QUALIFY rank() OVER (PARTITION BY id ORDER BY value DESC) = 1
)
SELECT location_id, coalesce(pollutant, 'unknown') AS pollutant, count(*) AS hours, max(us_aqi) AS max_us_aqi
FROM h LEFT JOIN cause USING (id)
GROUP BY 1, 2
