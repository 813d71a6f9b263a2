SELECT file_name, line_no, CAST(i + 1 AS INTEGER) AS position, raw, CASE WHEN regexp_full_match(trim(raw), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(raw) AS DOUBLE) END AS value FROM (
  SELECT file_name, line_no, unnest(range(0, len(string_split(line, ',')))) AS i, unnest(string_split(line, ',')) AS raw
  FROM csv_export_lines WHERE line_no >= 2)
WHERE i >= 1
