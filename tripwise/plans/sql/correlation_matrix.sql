, c AS (
  SELECT trip_miles, trip_time, base_passenger_fare, tips, CAST(day_of_month AS DOUBLE) AS day_of_month,
         CAST(month AS DOUBLE) AS month, CAST(request_hour AS DOUBLE) AS request_hour, wait_minutes
  FROM trusted
  WHERE trip_miles IS NOT NULL AND NOT isnan(trip_miles) AND trip_time IS NOT NULL AND NOT isnan(trip_time)
    AND base_passenger_fare IS NOT NULL AND NOT isnan(base_passenger_fare) AND tips IS NOT NULL AND NOT isnan(tips)
    AND wait_minutes IS NOT NULL AND NOT isnan(wait_minutes)
), u AS (
  UNPIVOT (SELECT row_number() OVER () AS rid, * FROM c)
  ON trip_miles, trip_time, base_passenger_fare, tips, day_of_month, month, request_hour, wait_minutes
  INTO NAME col VALUE v
)
SELECT a.col AS x, b.col AS y,
       CASE WHEN a.col = b.col THEN 1e0
            WHEN stddev_samp(a.v) > 0 AND stddev_samp(b.v) > 0
            THEN greatest(-1e0, least(1e0, covar_samp(a.v, b.v) / (stddev_samp(a.v) * stddev_samp(b.v)))) END AS r
FROM u AS a JOIN u AS b ON a.rid = b.rid
GROUP BY a.col, b.col
