, cal AS (SELECT snapshot_ts, row_number() OVER (ORDER BY snapshot_ts) AS seq FROM (SELECT DISTINCT snapshot_ts FROM flight_positions)),
spans AS (SELECT flight_id, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen, count(DISTINCT snapshot_ts) AS snapshots
  FROM flight_positions GROUP BY flight_id)
SELECT s.flight_id, s.first_seen, s.last_seen, s.snapshots,
  CAST(floor((epoch_us(s.last_seen) - epoch_us(s.first_seen)) / 60000000) AS BIGINT) AS observed_minutes,
  (l.seq - f.seq + 1 - s.snapshots)::BIGINT AS gaps
FROM spans s JOIN cal f ON f.snapshot_ts = s.first_seen JOIN cal l ON l.snapshot_ts = s.last_seen
