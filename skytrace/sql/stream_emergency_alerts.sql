SELECT flight_id, squawk, min(snapshot_ts), max(snapshot_ts), count(DISTINCT snapshot_ts)
FROM flight_positions WHERE squawk IN ('7500', '7600', '7700') GROUP BY flight_id, squawk
