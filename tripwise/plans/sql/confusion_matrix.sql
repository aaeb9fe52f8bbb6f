SELECT 0e0 AS label,
       COUNT(*) FILTER (WHERE label = 0 AND prediction = 0) AS pred_0,
       COUNT(*) FILTER (WHERE label = 0 AND prediction = 1) AS pred_1
FROM scored
UNION ALL
SELECT 1e0, COUNT(*) FILTER (WHERE label = 1 AND prediction = 0),
       COUNT(*) FILTER (WHERE label = 1 AND prediction = 1)
FROM scored
