, cells AS (
  UNPIVOT (SELECT flight_id, snapshot_ts, received_at, icao_24bit, registration, aircraft_code, number, callsign,
             airline_iata, airline_icao, origin_airport_iata, destination_airport_iata FROM flight_positions)
  ON icao_24bit, registration, aircraft_code, number, callsign, airline_iata, airline_icao, origin_airport_iata, destination_airport_iata
  INTO NAME field VALUE stored
),
newest AS (
  SELECT flight_id, field, max(struct_pack(s := snapshot_ts, r := received_at, v := stored)).v AS stored
  FROM cells WHERE stored NOT IN ('', 'N/A') GROUP BY ALL
)
SELECT f.flight_id, max(stored) FILTER (field = 'icao_24bit'), max(stored) FILTER (field = 'registration'),
  max(stored) FILTER (field = 'aircraft_code'), max(stored) FILTER (field = 'number'), max(stored) FILTER (field = 'callsign'),
  max(stored) FILTER (field = 'airline_iata'), max(stored) FILTER (field = 'airline_icao'),
  max(stored) FILTER (field = 'origin_airport_iata'), max(stored) FILTER (field = 'destination_airport_iata')
FROM (SELECT DISTINCT flight_id FROM flight_positions) f LEFT JOIN newest n USING (flight_id) GROUP BY f.flight_id
