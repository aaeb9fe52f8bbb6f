SELECT CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
            THEN SUM(neg * (above + pos * 5e-1)) / (SUM(pos) * SUM(neg)) END AS auc
FROM (
  SELECT score, pos, neg, COALESCE(SUM(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above
  FROM (SELECT score, COUNT(*) FILTER (WHERE label = 1) AS pos, COUNT(*) FILTER (WHERE label = 0) AS neg
        FROM scored GROUP BY score) AS s
) AS r
