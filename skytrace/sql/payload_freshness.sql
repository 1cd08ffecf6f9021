SELECT a.flight_id, a.snapshot_ts, d.fetched_at,
  CAST(floor((epoch_us(a.snapshot_ts) - epoch_us(d.fetched_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM attached a JOIN (SELECT DISTINCT fetch_id, fetched_at FROM flight_details) d USING (fetch_id)
