, copies AS (
  SELECT source_file, MAX(landed_at) AS landed_at FROM landing GROUP BY 1
), dropoffs AS (
  SELECT DISTINCT l.DOLocationID, l.dropoff_datetime FROM landing AS l
  JOIN copies AS m ON l.source_file = m.source_file AND l.landed_at = m.landed_at
  WHERE l.DOLocationID IS NOT NULL AND l.dropoff_datetime IS NOT NULL
)
SELECT t.* EXCLUDE (source_month, trip),
       (epoch_us(t.trip.request_datetime) - epoch_us(d.dropoff_datetime)) / 6e7 AS free_driver_minutes
FROM (SELECT DISTINCT * FROM trusted) AS t
JOIN copies AS m ON t.source_file = m.source_file AND t.landed_at = m.landed_at
ASOF LEFT JOIN dropoffs AS d
  ON t.trip.PULocationID = d.DOLocationID AND t.trip.request_datetime >= d.dropoff_datetime
