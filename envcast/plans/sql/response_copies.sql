SELECT run_id, feed, min(location_id) AS location_id, min(response_id) AS kept_response_id, count(*) - 1 AS copies FROM forecast_responses GROUP BY run_id, feed
