SELECT id, distance_km, estimated_flight_duration, origin_airport_country_name, destination_airport_country_name FROM (
  SELECT *, 2 * 6371.0 * asin(sqrt(CASE WHEN pow(sin((radians(destination_airport_latitude) - radians(origin_airport_latitude)) / 2), 2) + cos(radians(origin_airport_latitude)) * cos(radians(destination_airport_latitude)) * pow(sin((radians(destination_airport_longitude) - radians(origin_airport_longitude)) / 2), 2) > 1 THEN CAST(1 AS DOUBLE) ELSE pow(sin((radians(destination_airport_latitude) - radians(origin_airport_latitude)) / 2), 2) + cos(radians(origin_airport_latitude)) * cos(radians(destination_airport_latitude)) * pow(sin((radians(destination_airport_longitude) - radians(origin_airport_longitude)) / 2), 2) END)) AS distance_km FROM enriched)
WHERE distance_km IS NOT NULL ORDER BY distance_km DESC, id ASC LIMIT 1
