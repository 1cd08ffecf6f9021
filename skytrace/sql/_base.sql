-- Shared definitions: the latest position per flight, the chosen usable payload, the attached
-- flights, their typed payload fields, the country resolver, the registration country and the
-- enriched record (before and after the completeness filter).
positions_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY flight_id
    ORDER BY snapshot_ts DESC, received_at DESC, icao_24bit DESC NULLS LAST, latitude DESC NULLS LAST,
      longitude DESC NULLS LAST, heading DESC NULLS LAST, altitude DESC NULLS LAST, ground_speed DESC NULLS LAST,
      vertical_speed DESC NULLS LAST, on_ground DESC NULLS LAST, squawk DESC NULLS LAST, aircraft_code DESC NULLS LAST,
      registration DESC NULLS LAST, position_epoch DESC NULLS LAST, origin_airport_iata DESC NULLS LAST,
      destination_airport_iata DESC NULLS LAST, number DESC NULLS LAST, airline_iata DESC NULLS LAST,
      airline_icao DESC NULLS LAST, callsign DESC NULLS LAST) AS _rn
  FROM flight_positions
),
latest_positions AS (SELECT * EXCLUDE (_rn) FROM positions_ranked WHERE _rn = 1),
details_checked AS (
  SELECT *, (http_status = 200 AND payload IS NOT NULL AND regexp_matches(payload, '^[ \t\n\r]*\{')
             AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END) AS usable
  FROM flight_details
),
chosen AS (
  SELECT flight_id, fetch_id, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY fetched_at DESC, fetch_id DESC) AS _rn
    FROM details_checked WHERE usable) WHERE _rn = 1
),
attached AS (
  SELECT p.*, c.fetch_id, c.payload FROM latest_positions p JOIN chosen c USING (flight_id)
),
fields AS (
  SELECT flight_id, airline_iata, latitude, longitude, registration, origin_airport_iata, destination_airport_iata,
    CASE WHEN json_type(payload, '$.origin_airport_country_code') = 'VARCHAR' THEN json_extract_string(payload, '$.origin_airport_country_code') END AS origin_airport_country_code,
    CASE WHEN json_type(payload, '$.destination_airport_country_code') = 'VARCHAR' THEN json_extract_string(payload, '$.destination_airport_country_code') END AS destination_airport_country_code,
    CASE WHEN json_type(payload, '$.origin_airport_country_name') = 'VARCHAR' THEN json_extract_string(payload, '$.origin_airport_country_name') END AS raw_origin_country_name,
    CASE WHEN json_type(payload, '$.destination_airport_country_name') = 'VARCHAR' THEN json_extract_string(payload, '$.destination_airport_country_name') END AS raw_destination_country_name,
    CASE WHEN json_type(payload, '$.origin_airport_latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.origin_airport_latitude') AS DOUBLE) END AS origin_airport_latitude,
    CASE WHEN json_type(payload, '$.origin_airport_longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.origin_airport_longitude') AS DOUBLE) END AS origin_airport_longitude,
    CASE WHEN json_type(payload, '$.destination_airport_latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.destination_airport_latitude') AS DOUBLE) END AS destination_airport_latitude,
    CASE WHEN json_type(payload, '$.destination_airport_longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.destination_airport_longitude') AS DOUBLE) END AS destination_airport_longitude,
    CASE WHEN json_type(payload, '$.aircraft_model') = 'VARCHAR' THEN json_extract_string(payload, '$.aircraft_model') END AS aircraft_model,
    CASE WHEN json_type(payload, '$.time_details.scheduled.departure') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.time_details.scheduled.departure') AS BIGINT) END AS sched_departure,
    CASE WHEN json_type(payload, '$.time_details.scheduled.arrival') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.time_details.scheduled.arrival') AS BIGINT) END AS sched_arrival,
    CASE WHEN json_type(payload, '$.time_details.real.departure') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.time_details.real.departure') AS BIGINT) END AS real_departure
  FROM attached
),
resolver AS (
  SELECT r.raw, r.corrected, c.alpha2,
    CASE c.continent_code WHEN 'NA' THEN 'North America' WHEN 'SA' THEN 'South America' WHEN 'AS' THEN 'Asia'
      WHEN 'OC' THEN 'Australia' WHEN 'AF' THEN 'Africa' WHEN 'EU' THEN 'Europe' END AS continent,
    c.name IS NOT NULL AS known
  FROM (SELECT raw_name AS raw, name AS corrected FROM country_aliases
        UNION ALL
        SELECT name, name FROM countries WHERE name NOT IN (SELECT raw_name FROM country_aliases)) r
  LEFT JOIN countries c ON c.name = r.corrected
),
resolved AS (
  SELECT f.*,
    coalesce(ro.corrected, f.raw_origin_country_name) AS origin_name, ro.alpha2 AS origin_alpha2,
    ro.continent AS origin_continent, coalesce(ro.known, false) AS origin_known,
    coalesce(rd.corrected, f.raw_destination_country_name) AS destination_name, rd.alpha2 AS destination_alpha2,
    rd.continent AS destination_continent, coalesce(rd.known, false) AS destination_known
  FROM fields f
  LEFT JOIN resolver ro ON ro.raw = f.raw_origin_country_name
  LEFT JOIN resolver rd ON rd.raw = f.raw_destination_country_name
),
marks AS (
  SELECT f.flight_id, arg_max(m.country, length(m.prefix)) AS aircraft_country
  FROM fields f LEFT JOIN registration_marks m ON length(m.prefix) > 0 AND starts_with(f.registration, m.prefix)
  GROUP BY f.flight_id
),
projected AS (
  SELECT r.flight_id AS id, r.airline_iata, r.origin_airport_country_code, r.destination_airport_country_code,
    r.latitude, r.longitude, r.destination_airport_latitude, r.destination_airport_longitude,
    split_part(r.aircraft_model, ' ', 1) AS aircraft_manufacturer, r.aircraft_model, r.registration,
    r.sched_departure, r.sched_arrival,
    r.origin_airport_iata, r.destination_airport_iata,
    r.origin_name AS origin_airport_country_name, r.destination_name AS destination_airport_country_name,
    r.origin_continent, r.destination_continent,
    r.sched_arrival - r.sched_departure AS estimated_flight_duration, m.aircraft_country,
    r.origin_airport_latitude, r.origin_airport_longitude
  FROM resolved r JOIN marks m USING (flight_id)
),
enriched AS (
  SELECT * FROM projected
  WHERE airline_iata IS NOT NULL AND origin_airport_country_code IS NOT NULL
    AND destination_airport_country_code IS NOT NULL AND aircraft_manufacturer IS NOT NULL
)
