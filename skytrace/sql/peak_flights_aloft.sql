, flights AS (
  SELECT airline_iata AS c, sched_departure AS d, sched_arrival AS a FROM enriched WHERE estimated_flight_duration > 0 AND airline_iata <> 'N/A'
),
moments AS (SELECT c, d AS moment FROM flights UNION SELECT c, a FROM flights),
levels AS (
  SELECT m.c, m.moment, (SELECT count(*) FROM flights f WHERE f.c = m.c AND f.d <= m.moment AND m.moment < f.a) AS n,
    lead(m.moment) OVER (PARTITION BY m.c ORDER BY m.moment) - m.moment AS seconds FROM moments m
)
SELECT c, n, min(moment), CAST(sum(seconds) AS BIGINT) FROM levels l WHERE n = (SELECT max(n) FROM levels x WHERE x.c = l.c) GROUP BY c, n
