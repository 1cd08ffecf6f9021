SELECT flight_id, snapshot_ts, received_at,
  CAST(floor((epoch_us(received_at) - epoch_us(snapshot_ts)) / 1000000) AS BIGINT) AS delay_seconds
FROM (SELECT DISTINCT flight_id, snapshot_ts, received_at, icao_24bit, latitude, longitude, heading, altitude, ground_speed, vertical_speed, on_ground, squawk, aircraft_code, registration, position_epoch, origin_airport_iata, destination_airport_iata, number, airline_iata, airline_icao, callsign FROM flight_positions) WHERE epoch_us(received_at) - epoch_us(snapshot_ts) > 21600000000
