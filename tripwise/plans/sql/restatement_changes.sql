SELECT n.* EXCLUDE (newer, previous_landed_at, more), newer AS landed_at, previous_landed_at,
       CASE WHEN more > 0 THEN 'added' ELSE 'removed' END AS change, CAST(abs(more) AS BIGINT) AS row_count
FROM (
  SELECT landing.* EXCLUDE (landed_at), newer, previous_landed_at,
         SUM(CASE WHEN landing.landed_at = newer THEN 1 ELSE -1 END) AS more
  FROM landing JOIN (
    SELECT source_file, landed_at AS newer, LAG(landed_at) OVER (PARTITION BY source_file ORDER BY landed_at) AS previous_landed_at
    FROM (SELECT DISTINCT source_file, landed_at FROM landing) AS c
  ) AS p ON landing.source_file = p.source_file AND landing.landed_at IN (newer, previous_landed_at)
  WHERE previous_landed_at IS NOT NULL
  GROUP BY ALL
) AS n WHERE more <> 0
