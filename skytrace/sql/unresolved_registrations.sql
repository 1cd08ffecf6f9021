SELECT registration, count(DISTINCT flight_id) AS flights FROM flight_positions p
WHERE registration IS NOT NULL AND registration <> ''
  AND NOT EXISTS (SELECT 1 FROM registration_marks m WHERE length(m.prefix) > 0 AND starts_with(p.registration, m.prefix))
GROUP BY registration
