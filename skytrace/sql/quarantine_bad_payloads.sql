SELECT DISTINCT fetch_id, flight_id, fetched_at,
  CASE WHEN payload IS NULL THEN 'null_payload'
       WHEN NOT (regexp_matches(payload, '^[ \t\n\r]*\{') AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END) THEN 'invalid_json'
       ELSE 'unknown_flight' END AS reason
FROM flight_details d
WHERE http_status = 200 AND (payload IS NULL
  OR NOT (regexp_matches(payload, '^[ \t\n\r]*\{') AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END)
  OR flight_id NOT IN (SELECT flight_id FROM flight_positions))
