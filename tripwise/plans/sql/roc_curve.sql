SELECT 0 AS point, CAST(NULL AS DOUBLE) AS threshold,
       CASE WHEN (SELECT COUNT(*) FROM scored WHERE label = 0) > 0 THEN 0e0 END AS fpr,
       CASE WHEN (SELECT COUNT(*) FROM scored WHERE label = 1) > 0 THEN 0e0 END AS tpr
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY score DESC) AS INTEGER) AS point, score AS threshold,
       CAST(SUM(neg) OVER (ORDER BY score DESC) AS DOUBLE) / NULLIF((SELECT COUNT(*) FROM scored WHERE label = 0), 0) AS fpr,
       CAST(SUM(pos) OVER (ORDER BY score DESC) AS DOUBLE) / NULLIF((SELECT COUNT(*) FROM scored WHERE label = 1), 0) AS tpr
FROM (SELECT score, COUNT(*) FILTER (WHERE label = 1) AS pos, COUNT(*) FILTER (WHERE label = 0) AS neg
      FROM scored GROUP BY score) AS s
