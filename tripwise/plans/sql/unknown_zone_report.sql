SELECT l.source_month, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE pu.borough IS NULL) AS unknown_pickup,
       COUNT(*) FILTER (WHERE dz.borough IS NULL) AS unknown_dropoff,
       COUNT(*) FILTER (WHERE pu.borough IS NULL OR dz.borough IS NULL) AS unknown_either
FROM landing_m AS l
LEFT JOIN zmap AS pu ON l.PULocationID = pu.location_id
LEFT JOIN zmap AS dz ON l.DOLocationID = dz.location_id
GROUP BY 1
