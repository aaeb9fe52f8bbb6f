SELECT day_type, request_hour, COUNT(*) AS trips,
       AVG(CASE WHEN isnan(wait_minutes) THEN NULL ELSE wait_minutes END) AS mean_wait_minutes,
       AVG(CASE WHEN isnan(trip_miles) THEN NULL ELSE trip_miles END) AS mean_trip_miles
FROM trusted GROUP BY 1, 2
