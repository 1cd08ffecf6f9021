, per_flight AS (
  SELECT flight_id, min(fetched_at) FILTER (WHERE http_status = 200) AS first_ok FROM flight_details GROUP BY flight_id),
counted AS (
  SELECT f.flight_id, CASE WHEN f.first_ok IS NOT NULL THEN
      count(DISTINCT d.fetch_id) FILTER (WHERE d.http_status <> 200 AND d.fetched_at < f.first_ok) END AS failures
  FROM per_flight f JOIN flight_details d USING (flight_id) GROUP BY f.flight_id, f.first_ok)
SELECT failures, count(*) AS flights FROM counted GROUP BY failures
