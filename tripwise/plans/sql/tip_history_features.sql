, trips AS (
  SELECT ROW_NUMBER() OVER () AS id, t.* FROM (SELECT DISTINCT * FROM labelled_all) AS t
  JOIN (SELECT source_file, MAX(landed_at) AS landed_at FROM landing GROUP BY 1) AS m
    ON t.source_file = m.source_file AND t.landed_at = m.landed_at
), history AS (
  SELECT a.id, COUNT(*) AS earlier_trips, AVG(b.label) AS good_tip_share
  FROM trips AS a JOIN trips AS b
    ON a.trip.PULocationID = b.trip.PULocationID AND a.id <> b.id
    AND b.trip.dropoff_datetime >= a.trip.request_datetime - INTERVAL 28 DAY
    AND b.trip.dropoff_datetime < a.trip.request_datetime
  GROUP BY 1
)
SELECT t.* EXCLUDE (id, source_month, trip, label20, label), COALESCE(h.earlier_trips, 0) AS earlier_trips, h.good_tip_share
FROM trips AS t LEFT JOIN history AS h ON t.id = h.id
