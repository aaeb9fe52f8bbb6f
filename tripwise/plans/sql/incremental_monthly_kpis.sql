SELECT l.source_month, MAX(l.landed_at) AS landed_at, COUNT(*) AS trips,
       AVG(CASE WHEN isnan(base_passenger_fare) THEN NULL ELSE base_passenger_fare END) AS mean_fare,
       AVG(CASE WHEN isnan(tips) THEN NULL ELSE tips END) AS mean_tips,
       AVG(label) AS good_tip_share,
       AVG(CASE WHEN isnan(wait_minutes) THEN NULL ELSE wait_minutes END) AS mean_wait_minutes,
       AVG(CASE WHEN isnan(trip_miles) THEN NULL ELSE trip_miles END) AS mean_trip_miles
FROM labelled_all AS l
JOIN (SELECT source_file, MAX(landed_at) AS landed_at FROM landing GROUP BY 1) AS m
  ON l.source_file = m.source_file AND l.landed_at = m.landed_at
GROUP BY 1
