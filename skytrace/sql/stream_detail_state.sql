SELECT flight_id, fetch_id, fetched_at, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY fetched_at DESC, fetch_id DESC) AS _rn
  FROM details_checked WHERE usable) WHERE _rn = 1
