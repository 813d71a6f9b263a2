WITH h AS (SELECT file_name, list_transform(string_split(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END, ','), lambda x: regexp_replace(regexp_replace(lower(regexp_replace(x, '^\s+|\s+$', '', 'g')), '[ -]', '_', 'g'), '_{2,}', '_', 'g')) AS names
  FROM csv_export_lines WHERE line_no = 1),
d_weather_soil AS (
  SELECT l.file_name, l.line_no, string_split(l.line, ',') AS f, h.names,
    CAST(regexp_extract(l.file_name, 'location_id=([0-9]+)', 1) AS BIGINT) AS location_id,
    regexp_extract(l.file_name, '([^/]+)\.csv$', 1) AS export
  FROM csv_export_lines l LEFT JOIN h ON l.file_name = h.file_name
  WHERE l.line_no >= 2 AND starts_with(l.file_name, 'exports/weather_soil/')
),
r_weather_soil AS (
  SELECT file_name, line_no, location_id, export, CASE WHEN regexp_full_match(substr(f[1], 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(f[1], 1, 19), '%Y-%m-%d %H:%M:%S') END AS date,
    CASE WHEN list_position(names, 'temperature_2m') > 0 THEN CASE WHEN regexp_full_match(trim(f[list_position(names, 'temperature_2m')]), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(f[list_position(names, 'temperature_2m')]) AS DOUBLE) END END AS temperature_2m,
    CASE WHEN list_position(names, 'relative_humidity_2m') > 0 THEN CASE WHEN regexp_full_match(trim(f[list_position(names, 'relative_humidity_2m')]), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(f[list_position(names, 'relative_humidity_2m')]) AS DOUBLE) END END AS relative_humidity_2m,
    CASE WHEN list_position(names, 'precipitation_probability') > 0 THEN CASE WHEN regexp_full_match(trim(f[list_position(names, 'precipitation_probability')]), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(f[list_position(names, 'precipitation_probability')]) AS DOUBLE) END END AS precipitation_probability,
    CASE WHEN list_position(names, 'precipitation') > 0 THEN CASE WHEN regexp_full_match(trim(f[list_position(names, 'precipitation')]), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(f[list_position(names, 'precipitation')]) AS DOUBLE) END END AS precipitation,
    CASE WHEN list_position(names, 'wind_speed_10m') > 0 THEN CASE WHEN regexp_full_match(trim(f[list_position(names, 'wind_speed_10m')]), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(f[list_position(names, 'wind_speed_10m')]) AS DOUBLE) END END AS wind_speed_10m,
    CASE WHEN list_position(names, 'soil_temperature_0cm') > 0 THEN CASE WHEN regexp_full_match(trim(f[list_position(names, 'soil_temperature_0cm')]), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(f[list_position(names, 'soil_temperature_0cm')]) AS DOUBLE) END END AS soil_temperature_0cm,
    CASE WHEN list_position(names, 'soil_moisture_0_to_1cm') > 0 THEN CASE WHEN regexp_full_match(trim(f[list_position(names, 'soil_moisture_0_to_1cm')]), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(f[list_position(names, 'soil_moisture_0_to_1cm')]) AS DOUBLE) END END AS soil_moisture_0_to_1cm
  FROM d_weather_soil
  WHERE names IS NOT NULL AND len(f) <= len(names)
)
SELECT file_name, line_no, location_id, date, temperature_2m, relative_humidity_2m, precipitation_probability, precipitation, wind_speed_10m, soil_temperature_0cm, soil_moisture_0_to_1cm FROM r_weather_soil WHERE date IS NOT NULL
