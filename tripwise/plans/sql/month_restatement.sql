SELECT l.* FROM landing AS l
JOIN (SELECT source_file, MAX(landed_at) AS landed_at FROM landing GROUP BY 1) AS m
  ON l.source_file = m.source_file AND l.landed_at = m.landed_at
