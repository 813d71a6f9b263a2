SELECT location_id, m.latitude, m.longitude, m.elevation, m.timezone, m.timezone_abbreviation, m.utc_offset_seconds FROM (
  SELECT location_id, arg_max({'latitude': latitude, 'longitude': longitude, 'elevation': elevation, 'timezone': timezone,
    'timezone_abbreviation': timezone_abbreviation, 'utc_offset_seconds': utc_offset_seconds}, (fetched_at, response_id)) AS m
  FROM forecast_responses WHERE error IS NULL GROUP BY location_id)
