SELECT year, month, COUNT(*) AS trips FROM trusted GROUP BY 1, 2 ORDER BY 1, 2
