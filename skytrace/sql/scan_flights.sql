SELECT DISTINCT flight_id, snapshot_ts, received_at, icao_24bit, latitude, longitude, heading, altitude, ground_speed, vertical_speed, on_ground, squawk, aircraft_code, registration, position_epoch, origin_airport_iata, destination_airport_iata, number, airline_iata, airline_icao, callsign FROM flight_positions
WHERE snapshot_ts = (SELECT snapshot_ts FROM flight_positions GROUP BY snapshot_ts ORDER BY count(*) DESC, snapshot_ts DESC LIMIT 1)
