SELECT origin_airport_iata, CAST((sched_departure % 86400 + 86400) % 86400 // 3600 AS INTEGER) AS hour, count(*) AS departures
FROM enriched WHERE sched_departure IS NOT NULL AND origin_airport_iata IS NOT NULL GROUP BY ALL
