SELECT role, country_name, payload_code, expected_code, count(*) AS number_of_flights FROM (
  SELECT 'origin' AS role, origin_name AS country_name, origin_airport_country_code AS payload_code, origin_alpha2 AS expected_code FROM resolved
  UNION ALL
  SELECT 'destination', destination_name, destination_airport_country_code, destination_alpha2 FROM resolved)
WHERE expected_code IS NOT NULL AND (payload_code IS NULL OR payload_code <> expected_code)
GROUP BY role, country_name, payload_code, expected_code
