SELECT CAST(trunc(CASE WHEN trip_miles IS NULL OR isnan(trip_miles) THEN 0e0 ELSE trip_miles END) AS BIGINT) AS whole_miles,
       COUNT(*) AS trips
FROM landing GROUP BY 1
