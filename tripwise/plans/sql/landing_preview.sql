SELECT CAST(request_datetime AS DATE) AS request_date,
       rtrim(rtrim(strftime(request_datetime, '%H:%M:%S.%f'), '0'), '.') AS request_time,
       source_file, landed_at, PULocationID, DOLocationID, trip_miles, base_passenger_fare
FROM landing WHERE request_datetime IS NOT NULL
ORDER BY request_datetime, source_file, landed_at, PULocationID NULLS FIRST, DOLocationID NULLS FIRST,
         trip_miles NULLS FIRST, base_passenger_fare NULLS FIRST
LIMIT 10
