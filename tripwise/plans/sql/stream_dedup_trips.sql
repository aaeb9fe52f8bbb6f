SELECT t.* EXCLUDE (source_month, trip)
FROM (SELECT DISTINCT * FROM trusted) AS t
JOIN (SELECT source_file, MAX(landed_at) AS landed_at FROM landing GROUP BY 1) AS m
  ON t.source_file = m.source_file AND t.landed_at = m.landed_at
