SELECT replace(lower(regexp_replace(some_value, '^[ \t]+|[ \t]+$', '', 'g')), '-', '_') AS label, count(*) AS records,
  count(*) FILTER (WHERE nested_value IS NOT NULL AND json_valid(nested_value)) AS valid_json
FROM api_records GROUP BY 1
