SELECT airline_iata, count(DISTINCT nullif(upper(regexp_replace(registration, '^\s+|\s+$', '', 'g')), '')) AS aircraft, count(DISTINCT flight_id) AS flights
FROM flight_positions WHERE (airline_iata IS NOT NULL AND airline_iata <> '' AND airline_iata <> 'N/A') GROUP BY airline_iata
