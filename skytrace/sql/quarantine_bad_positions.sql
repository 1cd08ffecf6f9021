SELECT flight_id, snapshot_ts, received_at, latitude, longitude, reason FROM (
  SELECT DISTINCT flight_id, snapshot_ts, received_at, icao_24bit, latitude, longitude, heading, altitude, ground_speed, vertical_speed, on_ground, squawk, aircraft_code, registration, position_epoch, origin_airport_iata, destination_airport_iata, number, airline_iata, airline_icao, callsign, CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing_coordinates'
  WHEN latitude < -90 OR latitude > 90 THEN 'latitude_out_of_range'
  WHEN longitude < -180 OR longitude > 180 THEN 'longitude_out_of_range'
  WHEN latitude = 0 AND longitude = 0 THEN 'null_island' END AS reason FROM flight_positions) WHERE reason IS NOT NULL
