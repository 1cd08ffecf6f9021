SELECT Code, count(*) AS airline_rows, list_sort(list_distinct(list(Name) FILTER (WHERE Name IS NOT NULL))) AS names
FROM airlines WHERE Code IS NOT NULL AND Code <> '' GROUP BY Code HAVING count(*) >= 2
