WITH h AS (SELECT file_name, list_transform(string_split(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END, ','), lambda x: regexp_replace(regexp_replace(lower(regexp_replace(x, '^\s+|\s+$', '', 'g')), '[ -]', '_', 'g'), '_{2,}', '_', 'g')) AS names
  FROM csv_export_lines WHERE line_no = 1),
d AS (SELECT l.file_name, l.line_no, string_split(l.line, ',') AS f, h.names FROM csv_export_lines l LEFT JOIN h ON l.file_name = h.file_name WHERE l.line_no >= 2)
SELECT file_name, line_no, reason FROM (
  SELECT file_name, line_no,
    CASE WHEN NOT (regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2})?') AND try_strptime(substr(f[1], 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN 'bad_date'
         WHEN names IS NOT NULL AND len(f) < len(names) THEN 'too_few_fields'
         WHEN names IS NOT NULL AND len(f) > len(names) THEN 'too_many_fields' END AS reason
  FROM d)
WHERE reason IS NOT NULL
