SELECT DISTINCT country_name FROM (
  SELECT origin_name AS country_name, origin_known AS known FROM resolved
  UNION ALL SELECT destination_name, destination_known FROM resolved) WHERE NOT known
