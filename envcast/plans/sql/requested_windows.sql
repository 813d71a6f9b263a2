SELECT run_id, feed, location_id, start_date, end_date, end_date >= start_date AS valid FROM (
  SELECT r.run_id, r.feed, r.location_id, CAST(r.fetched_at AT TIME ZONE l.timezone AS DATE) AS start_date,
    CASE WHEN r.feed = 'air_quality' THEN least(CAST(CAST(r.fetched_at AT TIME ZONE l.timezone AS DATE) + INTERVAL 7 DAY AS DATE), DATE '2026-06-05')
         ELSE CAST(CAST(r.fetched_at AT TIME ZONE l.timezone AS DATE) + INTERVAL 7 DAY AS DATE) END AS end_date
  FROM (SELECT DISTINCT run_id, feed, location_id, fetched_at FROM forecast_responses) r JOIN locations l ON r.location_id = l.location_id)
