, fetches AS (
  SELECT flight_id, bool_or(http_status = 200) AS ok, bool_or(usable) AS good FROM details_checked GROUP BY flight_id
),
gaps AS (
  SELECT id, list_filter([CASE WHEN aircraft_manufacturer IS NULL THEN 'aircraft_manufacturer' END,
    CASE WHEN airline_iata IS NULL THEN 'airline_iata' END,
    CASE WHEN destination_airport_country_code IS NULL THEN 'destination_airport_country_code' END,
    CASE WHEN origin_airport_country_code IS NULL THEN 'origin_airport_country_code' END], lambda x: x IS NOT NULL) AS missing
  FROM projected
)
SELECT p.flight_id,
  CASE WHEN f.flight_id IS NULL THEN 'never_fetched' WHEN NOT coalesce(ok, false) THEN 'fetch_failed'
    WHEN NOT good THEN 'unusable_payload' WHEN len(missing) > 0 THEN 'incomplete' ELSE 'enriched' END,
  coalesce(missing, [])
FROM latest_positions p LEFT JOIN fetches f USING (flight_id) LEFT JOIN gaps g ON g.id = p.flight_id
