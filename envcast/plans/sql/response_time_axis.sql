SELECT response_id, CAST(i AS INTEGER) AS position, to_timestamp(time_start + i * interval_seconds) AS time_utc
FROM (SELECT response_id, time_start, interval_seconds, unnest(range(0, CAST(ceil((time_end - time_start) / interval_seconds) AS BIGINT))) AS i
      FROM forecast_responses WHERE error IS NULL AND time_start IS NOT NULL AND time_end IS NOT NULL AND interval_seconds > 0 AND time_end > time_start)
