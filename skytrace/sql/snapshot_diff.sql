, pairs AS (SELECT DISTINCT flight_id, snapshot_ts FROM flight_positions),
cal AS (SELECT snapshot_ts, lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS prev_ts FROM (SELECT DISTINCT snapshot_ts FROM pairs)),
counted AS (
  SELECT c.snapshot_ts,
    (SELECT count(*) FROM pairs p WHERE p.snapshot_ts = c.snapshot_ts) AS flights,
    (SELECT count(*) FROM pairs p WHERE p.snapshot_ts = c.snapshot_ts
       AND NOT EXISTS (SELECT 1 FROM pairs q WHERE q.flight_id = p.flight_id AND q.snapshot_ts = c.prev_ts)) AS appeared,
    (SELECT count(*) FROM pairs q WHERE q.snapshot_ts = c.prev_ts
       AND NOT EXISTS (SELECT 1 FROM pairs p WHERE p.flight_id = q.flight_id AND p.snapshot_ts = c.snapshot_ts)) AS disappeared
  FROM cal c)
SELECT snapshot_ts, flights, appeared, disappeared FROM counted
