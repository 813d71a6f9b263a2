WITH
counts AS (
  UNPIVOT (SELECT location_id, date, utc_offset_seconds, fetched_at, run_id, grass_pollen AS grass, ragweed_pollen AS ragweed, olive_pollen AS olive, mugwort_pollen AS mugwort, birch_pollen AS birch, alder_pollen AS alder FROM air_hourly)
  ON grass, ragweed, olive, mugwort, birch, alder INTO NAME pollen VALUE value
),
hours AS (
  SELECT location_id, date, utc_offset_seconds, pollen, arg_max(value, (fetched_at, run_id)) AS value
  FROM counts WHERE NOT isnan(value) AND value >= 0 GROUP BY ALL
),
days AS (
  SELECT location_id, pollen, CAST(date AS DATE) AS day, CAST(round(avg(value), 6) AS DECIMAL(18, 6)) AS level FROM hours GROUP BY ALL
),
sums AS (
  SELECT *, year(day) AS year, sum(level) OVER (season ORDER BY day) AS so_far, sum(level) OVER season AS total
  FROM days WINDOW season AS (PARTITION BY location_id, pollen, year(day))
)
SELECT location_id, CAST(year AS INTEGER) AS year, pollen, min(day) FILTER (so_far * 1000 >= total * 25) AS start_day,
  min(day) FILTER (so_far * 1000 >= total * 975) AS end_day, arg_min(day, (-level, day)) AS peak_day,
  CAST(max(level) AS DOUBLE) AS peak_level, CAST(max(total) AS DOUBLE) AS total, count(*) AS days
FROM sums WHERE total > 0 GROUP BY location_id, year, pollen
