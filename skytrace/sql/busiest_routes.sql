SELECT origin_airport_iata, destination_airport_iata, number_of_flights, rank FROM (
  SELECT origin_airport_iata, destination_airport_iata, count(*) AS number_of_flights,
    CAST(row_number() OVER (ORDER BY count(*) DESC, origin_airport_iata ASC, destination_airport_iata ASC) AS INTEGER) AS rank
  FROM enriched WHERE (origin_airport_iata IS NOT NULL AND origin_airport_iata <> '' AND origin_airport_iata <> 'N/A') AND (destination_airport_iata IS NOT NULL AND destination_airport_iata <> '' AND destination_airport_iata <> 'N/A')
  GROUP BY origin_airport_iata, destination_airport_iata) WHERE rank <= 20
