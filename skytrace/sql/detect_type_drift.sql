, kinds_seen AS (
  SELECT k AS key,
    CASE json_type(payload, '$."' || k || '"') WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
      WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'float'
      WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' END AS kind
  FROM (SELECT payload, unnest(json_keys(payload)) AS k FROM attached))
SELECT key, list_sort(list_distinct(list(kind))) AS kinds FROM kinds_seen GROUP BY key HAVING count(DISTINCT kind) >= 2
