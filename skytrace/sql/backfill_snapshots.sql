, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_ts, flight_id ORDER BY received_at DESC, icao_24bit DESC NULLS LAST, latitude DESC NULLS LAST,
      longitude DESC NULLS LAST, heading DESC NULLS LAST, altitude DESC NULLS LAST, ground_speed DESC NULLS LAST,
      vertical_speed DESC NULLS LAST, on_ground DESC NULLS LAST, squawk DESC NULLS LAST, aircraft_code DESC NULLS LAST,
      registration DESC NULLS LAST, position_epoch DESC NULLS LAST, origin_airport_iata DESC NULLS LAST,
      destination_airport_iata DESC NULLS LAST, number DESC NULLS LAST, airline_iata DESC NULLS LAST,
      airline_icao DESC NULLS LAST, callsign DESC NULLS LAST) AS rn FROM flight_positions),
per_snapshot AS (
  SELECT r.snapshot_ts, r.flight_id, r.airline_iata, r.registration, c.payload FROM ranked r JOIN chosen c USING (flight_id) WHERE rn = 1),
complete AS (
  SELECT snapshot_ts, flight_id FROM per_snapshot
  WHERE airline_iata IS NOT NULL
    AND json_type(payload, '$.origin_airport_country_code') = 'VARCHAR'
    AND json_type(payload, '$.destination_airport_country_code') = 'VARCHAR'
    AND json_type(payload, '$.aircraft_model') = 'VARCHAR')
SELECT s.snapshot_ts, s.flights, coalesce(d.n, 0) AS detailed_flights, coalesce(e.n, 0) AS enriched_flights
FROM (SELECT snapshot_ts, count(DISTINCT flight_id) AS flights FROM flight_positions GROUP BY snapshot_ts) s
LEFT JOIN (SELECT snapshot_ts, count(*) AS n FROM per_snapshot GROUP BY snapshot_ts) d USING (snapshot_ts)
LEFT JOIN (SELECT snapshot_ts, count(*) AS n FROM complete GROUP BY snapshot_ts) e USING (snapshot_ts)
