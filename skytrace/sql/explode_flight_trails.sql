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
    WHERE json_type(payload, '$.trail') = 'ARRAY')))
SELECT flight_id, point_index, lat, lng, alt, spd, ts, hd FROM points
