SELECT origin_continent,
  count(*) FILTER (WHERE destination_continent = 'Africa') AS africa,
  count(*) FILTER (WHERE destination_continent = 'Asia') AS asia,
  count(*) FILTER (WHERE destination_continent = 'Australia') AS australia,
  count(*) FILTER (WHERE destination_continent = 'Europe') AS europe,
  count(*) FILTER (WHERE destination_continent = 'North America') AS north_america,
  count(*) FILTER (WHERE destination_continent = 'South America') AS south_america
FROM enriched WHERE origin_continent IS NOT NULL AND destination_continent IS NOT NULL GROUP BY origin_continent
