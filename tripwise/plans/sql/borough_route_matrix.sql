SELECT PULocationBorough, DOLocationBorough, COUNT(*) AS trips FROM trusted GROUP BY 1, 2
