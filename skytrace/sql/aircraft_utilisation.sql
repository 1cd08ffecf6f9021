SELECT tail_number, count(DISTINCT flight_id) AS flights,
  count(DISTINCT CASE WHEN on_ground = 0 THEN (flight_id, snapshot_ts) END) AS airborne_snapshots,
  min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen
FROM (SELECT *, nullif(upper(regexp_replace(registration, '^\s+|\s+$', '', 'g')), '') AS tail_number FROM flight_positions) WHERE tail_number IS NOT NULL GROUP BY tail_number
