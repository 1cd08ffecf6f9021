SELECT 'flight_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE flight_id IS NULL) AS nulls, count(*) FILTER (WHERE flight_id = '')::BIGINT AS empties, count(*) FILTER (WHERE flight_id = 'N/A')::BIGINT AS sentinels FROM flight_positions
UNION ALL SELECT 'snapshot_ts' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE snapshot_ts IS NULL) AS nulls, 0::BIGINT AS empties, 0::BIGINT AS sentinels FROM flight_positions
UNION ALL SELECT 'received_at' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE received_at IS NULL) AS nulls, 0::BIGINT AS empties, 0::BIGINT AS sentinels FROM flight_positions
UNION ALL SELECT 'icao_24bit' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE icao_24bit IS NULL) AS nulls, count(*) FILTER (WHERE icao_24bit = '')::BIGINT AS empties, count(*) FILTER (WHERE icao_24bit = 'N/A')::BIGINT AS sentinels FROM flight_positions
UNION ALL SELECT 'latitude' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE latitude IS NULL) AS nulls, 0::BIGINT AS empties, 0::BIGINT AS sentinels FROM flight_positions
UNION ALL SELECT 'longitude' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE longitude IS NULL) AS nulls, 0::BIGINT AS empties, 0::BIGINT AS sentinels FROM flight_positions
UNION ALL SELECT 'heading' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE heading IS NULL) AS nulls, 0::BIGINT AS empties, 0::BIGINT AS sentinels FROM flight_positions
UNION ALL SELECT 'altitude' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE altitude IS NULL) AS nulls, 0::BIGINT AS empties, 0::BIGINT AS sentinels FROM flight_positions
UNION ALL SELECT 'ground_speed' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE ground_speed IS NULL) AS nulls, 0::BIGINT AS empties, 0::BIGINT AS sentinels FROM flight_positions
UNION ALL SELECT 'vertical_speed' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE vertical_speed IS NULL) AS nulls, 0::BIGINT AS empties, 0::BIGINT AS sentinels FROM flight_positions
UNION ALL SELECT 'on_ground' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE on_ground IS NULL) AS nulls, 0::BIGINT AS empties, 0::BIGINT AS sentinels FROM flight_positions
UNION ALL SELECT 'squawk' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE squawk IS NULL) AS nulls, count(*) FILTER (WHERE squawk = '')::BIGINT AS empties, count(*) FILTER (WHERE squawk = 'N/A')::BIGINT AS sentinels FROM flight_positions
UNION ALL SELECT 'aircraft_code' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE aircraft_code IS NULL) AS nulls, count(*) FILTER (WHERE aircraft_code = '')::BIGINT AS empties, count(*) FILTER (WHERE aircraft_code = 'N/A')::BIGINT AS sentinels FROM flight_positions
UNION ALL SELECT 'registration' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE registration IS NULL) AS nulls, count(*) FILTER (WHERE registration = '')::BIGINT AS empties, count(*) FILTER (WHERE registration = 'N/A')::BIGINT AS sentinels FROM flight_positions
UNION ALL SELECT 'position_epoch' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE position_epoch IS NULL) AS nulls, 0::BIGINT AS empties, 0::BIGINT AS sentinels FROM flight_positions
UNION ALL SELECT 'origin_airport_iata' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE origin_airport_iata IS NULL) AS nulls, count(*) FILTER (WHERE origin_airport_iata = '')::BIGINT AS empties, count(*) FILTER (WHERE origin_airport_iata = 'N/A')::BIGINT AS sentinels FROM flight_positions
UNION ALL SELECT 'destination_airport_iata' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE destination_airport_iata IS NULL) AS nulls, count(*) FILTER (WHERE destination_airport_iata = '')::BIGINT AS empties, count(*) FILTER (WHERE destination_airport_iata = 'N/A')::BIGINT AS sentinels FROM flight_positions
UNION ALL SELECT 'number' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE number IS NULL) AS nulls, count(*) FILTER (WHERE number = '')::BIGINT AS empties, count(*) FILTER (WHERE number = 'N/A')::BIGINT AS sentinels FROM flight_positions
UNION ALL SELECT 'airline_iata' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE airline_iata IS NULL) AS nulls, count(*) FILTER (WHERE airline_iata = '')::BIGINT AS empties, count(*) FILTER (WHERE airline_iata = 'N/A')::BIGINT AS sentinels FROM flight_positions
UNION ALL SELECT 'airline_icao' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE airline_icao IS NULL) AS nulls, count(*) FILTER (WHERE airline_icao = '')::BIGINT AS empties, count(*) FILTER (WHERE airline_icao = 'N/A')::BIGINT AS sentinels FROM flight_positions
UNION ALL SELECT 'callsign' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE callsign IS NULL) AS nulls, count(*) FILTER (WHERE callsign = '')::BIGINT AS empties, count(*) FILTER (WHERE callsign = 'N/A')::BIGINT AS sentinels FROM flight_positions
