SELECT origin_airport_iata, destination_airport_iata, count(*) AS flights,
  avg(real_departure - sched_departure) AS mean_delay_seconds,
  avg(CASE WHEN real_departure - sched_departure > 900 THEN 1.0 ELSE 0.0 END) AS late_share
FROM fields
WHERE origin_airport_iata IS NOT NULL AND origin_airport_iata NOT IN ('', 'N/A')
  AND destination_airport_iata IS NOT NULL AND destination_airport_iata NOT IN ('', 'N/A')
  AND sched_departure IS NOT NULL AND real_departure IS NOT NULL
GROUP BY origin_airport_iata, destination_airport_iata
