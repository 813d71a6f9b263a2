WITH
a AS (
  SELECT location_id, run_id, date, utc_offset_seconds, fetched_at, ingested_at,
    CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END AS pm10,
    CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END AS pm2_5,
    CASE WHEN isnan(carbon_monoxide) THEN NULL ELSE carbon_monoxide END AS carbon_monoxide,
    CASE WHEN isnan(ozone) THEN NULL ELSE ozone END AS ozone,
    CASE WHEN isnan(nitrogen_dioxide) THEN NULL ELSE nitrogen_dioxide END AS nitrogen_dioxide,
    CASE WHEN isnan(sulphur_dioxide) THEN NULL ELSE sulphur_dioxide END AS sulphur_dioxide,
    CASE WHEN isnan(us_aqi) THEN NULL ELSE us_aqi END AS us_aqi,
    CASE WHEN isnan(us_aqi_pm2_5) THEN NULL ELSE us_aqi_pm2_5 END AS us_aqi_pm2_5,
    CASE WHEN isnan(us_aqi_pm10) THEN NULL ELSE us_aqi_pm10 END AS us_aqi_pm10,
    CASE WHEN isnan(us_aqi_nitrogen_dioxide) THEN NULL ELSE us_aqi_nitrogen_dioxide END AS us_aqi_nitrogen_dioxide,
    CASE WHEN isnan(us_aqi_carbon_monoxide) THEN NULL ELSE us_aqi_carbon_monoxide END AS us_aqi_carbon_monoxide,
    CASE WHEN isnan(us_aqi_ozone) THEN NULL ELSE us_aqi_ozone END AS us_aqi_ozone,
    CASE WHEN isnan(us_aqi_sulphur_dioxide) THEN NULL ELSE us_aqi_sulphur_dioxide END AS us_aqi_sulphur_dioxide,
    CASE WHEN isnan(grass_pollen) THEN NULL ELSE grass_pollen END AS grass_pollen,
    CASE WHEN isnan(ragweed_pollen) THEN NULL ELSE ragweed_pollen END AS ragweed_pollen,
    CASE WHEN isnan(olive_pollen) THEN NULL ELSE olive_pollen END AS olive_pollen,
    CASE WHEN isnan(mugwort_pollen) THEN NULL ELSE mugwort_pollen END AS mugwort_pollen,
    CASE WHEN isnan(birch_pollen) THEN NULL ELSE birch_pollen END AS birch_pollen,
    CASE WHEN isnan(alder_pollen) THEN NULL ELSE alder_pollen END AS alder_pollen
  FROM (SELECT DISTINCT ON (run_id, date, utc_offset_seconds) * FROM air_hourly)
)
SELECT location_id, run_id, CAST(date AS DATE) AS day, count(*) AS hours, count(*) FILTER (WHERE us_aqi > 100) AS poor_air_hours, max(us_aqi) AS max_us_aqi
FROM a GROUP BY location_id, run_id, CAST(date AS DATE)
