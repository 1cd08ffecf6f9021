, points AS (
  SELECT flight_id, CAST(i - 1 AS INTEGER) AS point_index, e,
    CASE WHEN json_type(e, '$.lat') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(json_extract(e, '$.lat') AS DOUBLE) END AS lat,
    CASE WHEN json_type(e, '$.lng') IN ('BIGINT','UBIGINT','DOUBLE') THEN CAST(json_extract(e, '$.lng') AS DOUBLE) END AS lng,
    CASE WHEN json_type(e, '$.alt') IN ('BIGINT','UBIGINT') THEN CAST(json_extract(e, '$.alt') AS BIGINT) END AS alt,
    CASE WHEN json_type(e, '$.spd') IN ('BIGINT','UBIGINT') THEN CAST(json_extract(e, '$.spd') AS BIGINT) END AS spd,
    CASE WHEN json_type(e, '$.ts') IN ('BIGINT','UBIGINT') THEN CAST(json_extract(e, '$.ts') AS BIGINT) END AS ts,
    CASE WHEN json_type(e, '$.hd') IN ('BIGINT','UBIGINT') THEN CAST(json_extract(e, '$.hd') AS BIGINT) END AS hd
  FROM (SELECT flight_id, unnest(arr) AS e, generate_subscripts(arr, 1) AS i FROM (
    SELECT flight_id, CAST(json_extract(payload, '$.trail') AS JSON[]) AS arr FROM attached
    WHERE json_type(payload, '$.trail') = 'ARRAY'))),
usable_points AS (SELECT * FROM points WHERE lat IS NOT NULL AND lng IS NOT NULL AND ts IS NOT NULL),
legs AS (SELECT flight_id, lat, lng, lag(lat) OVER w AS plat, lag(lng) OVER w AS plng
  FROM usable_points WINDOW w AS (PARTITION BY flight_id ORDER BY ts ASC, point_index DESC)),
per_flight AS (SELECT flight_id, count(*) AS points, coalesce(sum(2 * 6371.0 * asin(sqrt(CASE WHEN pow(sin((radians(lat) - radians(plat)) / 2), 2) + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lng) - radians(plng)) / 2), 2) > 1 THEN CAST(1 AS DOUBLE) ELSE pow(sin((radians(lat) - radians(plat)) / 2), 2) + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lng) - radians(plng)) / 2), 2) END))), 0.0) AS flown_km FROM legs GROUP BY flight_id)
SELECT a.flight_id, coalesce(p.points, 0) AS points, coalesce(p.flown_km, 0.0) AS flown_km FROM attached a LEFT JOIN per_flight p USING (flight_id)
