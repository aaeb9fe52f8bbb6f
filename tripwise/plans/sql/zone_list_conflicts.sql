SELECT ids.location_id,
       CAST(COALESCE(l.listings, 0) AS INTEGER) AS listings,
       COALESCE(l.boroughs, CAST([] AS VARCHAR[])) AS boroughs,
       COALESCE(z.borough, 'N/A') AS chosen
FROM (SELECT CAST(range AS BIGINT) AS location_id FROM range(1, 266)) AS ids
LEFT JOIN (
  SELECT location_id, COUNT(*) AS listings, list_sort(list_distinct(list(borough))) AS boroughs
  FROM (SELECT borough, unnest(location_ids) AS location_id FROM borough_zones
        WHERE borough IN ('Bronx', 'Brooklyn', 'Queens', 'Manhattan', 'Staten Island')) AS e
  WHERE location_id IS NOT NULL GROUP BY 1
) AS l ON ids.location_id = l.location_id
LEFT JOIN zmap AS z ON ids.location_id = z.location_id
WHERE COALESCE(l.listings, 0) <> 1
