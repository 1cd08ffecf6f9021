SELECT f.flight_id, coalesce(h.fetch_attempts, 0)::BIGINT AS fetch_attempts, h.last_http_status
FROM (SELECT DISTINCT flight_id FROM flight_positions) f
LEFT JOIN (SELECT flight_id, count(DISTINCT fetch_id) AS fetch_attempts,
             arg_max(http_status, (fetched_at, fetch_id)) AS last_http_status, bool_or(usable) AS any_usable
           FROM details_checked GROUP BY flight_id) h USING (flight_id)
WHERE NOT coalesce(h.any_usable, false)
