SELECT name_key, count(*) AS locations, min(location_id) AS first_location_id FROM (
  SELECT location_id, regexp_replace(regexp_replace(trim(lower(nfc_normalize(location_name)), ' 	
'), '\s+', ' ', 'g'), '\s+,', ',', 'g') AS name_key
  FROM locations WHERE location_name IS NOT NULL)
GROUP BY name_key
