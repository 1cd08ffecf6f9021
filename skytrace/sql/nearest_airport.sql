, places AS (
  SELECT DISTINCT iata, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon FROM airports
  WHERE iata NOT IN ('', 'N/A') AND regexp_full_match(latitude, '-?[0-9]+(\.[0-9]+)?') AND abs(TRY_CAST(latitude AS DOUBLE)) <= 90
    AND regexp_full_match(longitude, '-?[0-9]+(\.[0-9]+)?') AND abs(TRY_CAST(longitude AS DOUBLE)) <= 180
),
valid AS (
  SELECT DISTINCT flight_id, snapshot_ts, latitude, longitude FROM flight_positions
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
),
measured AS (
  SELECT v.*, iata, 12742 * asin(sqrt(least(1, sin(radians(lat - latitude) / 2) ** 2
      + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(lon - longitude) / 2) ** 2))) AS km
  FROM valid v LEFT JOIN places ON true
),
near AS (
  SELECT flight_id, snapshot_ts, latitude, longitude, min(struct_pack(r := round(km, 9), code := iata, km := km)) AS best FROM measured GROUP BY ALL
)
SELECT flight_id, snapshot_ts, latitude, longitude, best.code, best.km FROM near
