, fetches AS (
  SELECT DISTINCT flight_id, fetch_id, fetched_at,
    CASE WHEN json_type(payload, '$.time_details.real.arrival') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.time_details.real.arrival') AS BIGINT) END AS landed,
    CASE WHEN json_type(payload, '$.time_details.estimated.arrival') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.time_details.estimated.arrival') AS BIGINT) END AS estimated
  FROM details_checked WHERE usable
),
landings AS (
  SELECT flight_id, max(struct_pack(a := fetched_at, b := fetch_id, c := landed)).c AS landed FROM fetches WHERE landed IS NOT NULL GROUP BY flight_id
)
SELECT (l.landed * 1000000 - epoch_us(fetched_at)) // 3600000000, count(*), count(DISTINCT flight_id),
  avg(estimated - l.landed), avg(abs(estimated - l.landed))
FROM fetches JOIN landings l USING (flight_id)
WHERE estimated IS NOT NULL AND l.landed * 1000000 > epoch_us(fetched_at) GROUP BY 1
