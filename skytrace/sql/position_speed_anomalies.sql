, fit AS (SELECT DISTINCT flight_id, snapshot_ts, received_at, icao_24bit, latitude, longitude, heading, altitude, ground_speed, vertical_speed, on_ground, squawk, aircraft_code, registration, position_epoch, origin_airport_iata, destination_airport_iata, number, airline_iata, airline_icao, callsign FROM flight_positions
  WHERE on_ground = 0 AND ground_speed IS NOT NULL AND aircraft_code IS NOT NULL),
stats AS (SELECT aircraft_code, avg(ground_speed) AS m, stddev_pop(ground_speed) AS s FROM fit GROUP BY aircraft_code HAVING stddev_pop(ground_speed) > 0)
SELECT flight_id, snapshot_ts, aircraft_code, ground_speed, z FROM (
  SELECT f.flight_id, f.snapshot_ts, f.aircraft_code, f.ground_speed, (f.ground_speed - s.m) / s.s AS z
  FROM fit f JOIN stats s USING (aircraft_code)) WHERE abs(z) > 4
