, rows_counted AS (
  SELECT latitude, longitude, altitude, name, icao, iata, country, count(*) AS copies FROM airports GROUP BY ALL),
iata_rows AS (SELECT iata, count(*) AS n FROM rows_counted WHERE iata IS NOT NULL AND iata <> '' GROUP BY iata),
known_countries AS (SELECT name AS c FROM countries UNION SELECT raw_name FROM country_aliases),
flagged AS (
  SELECT r.iata, r.name, unnest([
    CASE WHEN r.copies > 1 THEN 'repeated_row' END,
    CASE WHEN r.iata IS NULL OR r.iata = '' THEN 'missing_iata' END,
    CASE WHEN coalesce(i.n, 0) >= 2 THEN 'duplicate_iata' END,
    CASE WHEN NOT coalesce(regexp_full_match(r.latitude, '-?[0-9]+(\.[0-9]+)?') AND abs(TRY_CAST(r.latitude AS DOUBLE)) <= 90, false) THEN 'bad_latitude' END,
    CASE WHEN NOT coalesce(regexp_full_match(r.longitude, '-?[0-9]+(\.[0-9]+)?') AND abs(TRY_CAST(r.longitude AS DOUBLE)) <= 180, false) THEN 'bad_longitude' END,
    CASE WHEN r.country IS NULL OR r.country NOT IN (SELECT c FROM known_countries) THEN 'unknown_country' END]) AS issue
  FROM rows_counted r LEFT JOIN iata_rows i ON i.iata = r.iata)
SELECT DISTINCT iata, name, issue FROM flagged WHERE issue IS NOT NULL
