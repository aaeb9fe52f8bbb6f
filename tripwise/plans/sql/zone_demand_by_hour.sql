SELECT c.PULocationID, pu.borough AS PULocationBorough, CAST(hour(c.request_datetime) AS INTEGER) AS request_hour,
       COUNT(*) AS trips
FROM cleaned AS c
JOIN zmap AS pu ON c.PULocationID = pu.location_id
JOIN zmap AS dz ON c.DOLocationID = dz.location_id
GROUP BY 1, 2, 3
