SELECT l.source_month, l.n AS landing_rows, COALESCE(c.n, 0) AS cleaned_rows, COALESCE(t.n, 0) AS trusted_rows
FROM (SELECT source_month, COUNT(*) AS n FROM landing_m GROUP BY 1) AS l
LEFT JOIN (SELECT source_month, COUNT(*) AS n FROM cleaned GROUP BY 1) AS c ON l.source_month = c.source_month
LEFT JOIN (SELECT source_month, COUNT(*) AS n FROM trusted GROUP BY 1) AS t ON l.source_month = t.source_month
