SELECT time_bucket(INTERVAL 1 HOUR, snapshot_ts) AS window_start, airline_iata, count(DISTINCT flight_id) AS flights
FROM flight_positions WHERE epoch_us(received_at) - epoch_us(snapshot_ts) <= 21600000000 GROUP BY ALL
