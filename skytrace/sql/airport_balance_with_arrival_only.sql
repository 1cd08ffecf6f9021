, traffic AS (
  SELECT code, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals FROM (
    SELECT origin_airport_iata AS code, 1 AS dep, 0 AS arr FROM enriched
    UNION ALL SELECT destination_airport_iata, 0, 1 FROM enriched) WHERE code IS NOT NULL GROUP BY code)
SELECT a.name, t.departures, t.arrivals, abs(t.departures - t.arrivals) AS diff
FROM traffic t JOIN airports a ON a.iata = t.code 
ORDER BY diff DESC, name ASC NULLS LAST
