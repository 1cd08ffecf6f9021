, scoped AS (
  SELECT flight_id, upper(trim(registration, E' \t\n\r')) AS tail_number, sched_departure AS d, sched_arrival AS a,
    nullif(nullif(origin_airport_iata, ''), 'N/A') AS o, nullif(nullif(destination_airport_iata, ''), 'N/A') AS t
  FROM fields WHERE sched_departure IS NOT NULL AND sched_arrival IS NOT NULL AND trim(registration, E' \t\n\r') <> ''
)
SELECT flight_id, tail_number, row_number() OVER w, lead(flight_id) OVER w, lead(d) OVER w - a, t = lead(o) OVER w
FROM scoped WINDOW w AS (PARTITION BY tail_number ORDER BY d, flight_id)
