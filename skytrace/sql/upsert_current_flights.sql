SELECT l.flight_id, l.snapshot_ts, l.received_at, l.latitude, l.longitude, l.altitude, l.ground_speed, l.on_ground,
  l.origin_airport_iata, l.destination_airport_iata, l.airline_iata, l.registration, s.first_seen, s.snapshots_seen
FROM latest_positions l JOIN (SELECT flight_id, min(snapshot_ts) AS first_seen, count(DISTINCT snapshot_ts) AS snapshots_seen
  FROM flight_positions GROUP BY flight_id) s USING (flight_id)
