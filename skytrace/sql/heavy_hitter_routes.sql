, scope AS (SELECT * FROM enriched WHERE (origin_airport_iata IS NOT NULL AND origin_airport_iata <> '' AND origin_airport_iata <> 'N/A') AND (destination_airport_iata IS NOT NULL AND destination_airport_iata <> '' AND destination_airport_iata <> 'N/A'))
SELECT origin_airport_iata, destination_airport_iata, count(*) AS estimated_flights FROM scope
GROUP BY origin_airport_iata, destination_airport_iata HAVING count(*) >= 0.01 * (SELECT count(*) FROM scope)
