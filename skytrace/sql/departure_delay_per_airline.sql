SELECT airline_iata, count(*) AS flights, avg(real_departure - sched_departure) AS mean_delay_seconds,
  avg(CASE WHEN real_departure - sched_departure > 900 THEN 1.0 ELSE 0.0 END) AS late_share
FROM fields WHERE sched_departure IS NOT NULL AND real_departure IS NOT NULL AND airline_iata IS NOT NULL GROUP BY airline_iata
