SELECT PULocationBorough, COUNT(*) AS trips FROM trusted GROUP BY 1 ORDER BY 1
