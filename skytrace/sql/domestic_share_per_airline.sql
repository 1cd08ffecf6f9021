SELECT airline_iata, count(*) AS flights,
  count(*) FILTER (WHERE origin_airport_country_code = destination_airport_country_code AND origin_airport_country_code <> '') AS domestic_flights,
  (count(*) FILTER (WHERE origin_airport_country_code = destination_airport_country_code AND origin_airport_country_code <> ''))::DOUBLE / count(*) AS domestic_share
FROM enriched GROUP BY airline_iata
