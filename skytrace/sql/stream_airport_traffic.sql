SELECT time_bucket(INTERVAL 1 HOUR, snapshot_ts) AS window_start, origin_airport_iata, count(DISTINCT flight_id) AS airborne_flights
FROM flight_positions WHERE epoch_us(received_at) - epoch_us(snapshot_ts) <= 21600000000 AND on_ground = 0 AND (origin_airport_iata IS NOT NULL AND origin_airport_iata <> '' AND origin_airport_iata <> 'N/A') GROUP BY ALL
