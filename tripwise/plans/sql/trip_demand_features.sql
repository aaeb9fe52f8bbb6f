, latest AS (
  SELECT DISTINCT l.* FROM landing AS l
  JOIN (SELECT source_file, MAX(landed_at) AS landed_at FROM landing GROUP BY 1) AS m
    ON l.source_file = m.source_file AND l.landed_at = m.landed_at
), demand AS (
  SELECT DISTINCT PULocationID, request_datetime, COUNT(*) OVER (
    PARTITION BY PULocationID ORDER BY epoch_us(request_datetime) RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING
  ) AS recent_requests
  FROM latest WHERE request_datetime IS NOT NULL
)
SELECT t.* EXCLUDE (source_month, trip), d.recent_requests
FROM (SELECT DISTINCT * FROM trusted) AS t
JOIN (SELECT source_file, MAX(landed_at) AS landed_at FROM landing GROUP BY 1) AS m
  ON t.source_file = m.source_file AND t.landed_at = m.landed_at
JOIN demand AS d ON t.trip.PULocationID = d.PULocationID AND t.trip.request_datetime = d.request_datetime
