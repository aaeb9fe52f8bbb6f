SELECT source_month, COUNT(*) AS rows, COUNT(*) FILTER (WHERE label = 1) AS positives,
       (COUNT(*) FILTER (WHERE label = 1)) / COUNT(*) AS positive_share
FROM labelled GROUP BY 1
