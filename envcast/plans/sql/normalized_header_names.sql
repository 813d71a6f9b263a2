SELECT raw_name, regexp_replace(regexp_replace(lower(regexp_replace(raw_name, '^\s+|\s+$', '', 'g')), '[ -]', '_', 'g'), '_{2,}', '_', 'g') AS normalized_name FROM (
  SELECT DISTINCT unnest(string_split(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END, ',')) AS raw_name FROM csv_export_lines WHERE line_no = 1)
