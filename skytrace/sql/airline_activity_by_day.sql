SELECT CAST(timezone('UTC', snapshot_ts) AS DATE) AS day, airline_iata, count(DISTINCT flight_id) AS flights
FROM flight_positions GROUP BY ALL
