, train AS (
  SELECT 2 * 6371.0 * asin(sqrt(CASE WHEN pow(sin((radians(destination_airport_latitude) - radians(origin_airport_latitude)) / 2), 2) + cos(radians(origin_airport_latitude)) * cos(radians(destination_airport_latitude)) * pow(sin((radians(destination_airport_longitude) - radians(origin_airport_longitude)) / 2), 2) > 1 THEN CAST(1 AS DOUBLE) ELSE pow(sin((radians(destination_airport_latitude) - radians(origin_airport_latitude)) / 2), 2) + cos(radians(origin_airport_latitude)) * cos(radians(destination_airport_latitude)) * pow(sin((radians(destination_airport_longitude) - radians(origin_airport_longitude)) / 2), 2) END)) AS x,
    CAST(estimated_flight_duration AS DOUBLE) AS y FROM enriched WHERE estimated_flight_duration > 0)
SELECT avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) AS intercept, covar_pop(x, y) / var_pop(x) AS slope,
  corr(x, y) * corr(x, y) AS r2, count(*) AS n FROM train WHERE x IS NOT NULL
