SELECT flight_id, snapshot_ts, received_at, latitude, longitude, altitude, ground_speed, heading, on_ground,
  airline_iata, origin_airport_iata, destination_airport_iata FROM latest_positions
