, known AS (
  SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY fetched_at) AS _copy FROM details_checked WHERE usable
),
history AS (
  SELECT p.*, (SELECT max(struct_pack(fetched_at := k.fetched_at, fetch_id := k.fetch_id, payload := k.payload))
               FROM known k WHERE k._copy = 1 AND k.flight_id = p.flight_id AND k.fetched_at <= p.snapshot_ts) AS k
  FROM (SELECT DISTINCT * FROM flight_positions) p
)
SELECT * EXCLUDE (k), k.fetch_id AS fetch_id,
  CASE WHEN json_type(k.payload, '$.aircraft_model') = 'VARCHAR' THEN json_extract_string(k.payload, '$.aircraft_model') END AS aircraft_model,
  CASE WHEN json_type(k.payload, '$.time_details.scheduled.departure') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(k.payload, '$.time_details.scheduled.departure') AS BIGINT) END AS scheduled_departure,
  CASE WHEN json_type(k.payload, '$.time_details.scheduled.arrival') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(k.payload, '$.time_details.scheduled.arrival') AS BIGINT) END AS scheduled_arrival,
  CASE WHEN json_type(k.payload, '$.time_details.real.departure') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(k.payload, '$.time_details.real.departure') AS BIGINT) END AS real_departure,
  CASE WHEN json_type(k.payload, '$.time_details.real.arrival') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(k.payload, '$.time_details.real.arrival') AS BIGINT) END AS real_arrival,
  CASE WHEN json_type(k.payload, '$.time_details.estimated.arrival') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(k.payload, '$.time_details.estimated.arrival') AS BIGINT) END AS estimated_arrival
FROM history
