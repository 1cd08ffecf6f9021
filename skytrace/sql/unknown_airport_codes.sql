, ends AS (
  SELECT flight_id, origin_airport_iata AS code, true AS is_origin FROM flight_positions
  UNION ALL SELECT flight_id, destination_airport_iata, false FROM flight_positions)
SELECT code AS airport_iata, count(DISTINCT flight_id) FILTER (WHERE is_origin) AS as_origin,
  count(DISTINCT flight_id) FILTER (WHERE NOT is_origin) AS as_destination
FROM ends WHERE (code IS NOT NULL AND code <> '' AND code <> 'N/A') AND code NOT IN (SELECT iata FROM airports WHERE iata IS NOT NULL) GROUP BY code
