SELECT time_bucket(INTERVAL 15 MINUTE, fetched_at) AS window_start, http_status,
  count(DISTINCT fetch_id) AS fetches, count(DISTINCT flight_id) AS flights FROM flight_details GROUP BY ALL
