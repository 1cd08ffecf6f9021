SELECT role, country_name, count(*) AS number_of_flights FROM (
  SELECT 'origin' AS role, origin_airport_country_name AS country_name FROM enriched WHERE origin_continent IS NULL
  UNION ALL
  SELECT 'destination', destination_airport_country_name FROM enriched WHERE destination_continent IS NULL)
GROUP BY role, country_name
