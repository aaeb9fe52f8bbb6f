SELECT source_file, NULLIF(regexp_extract(source_file, '(\d{4}-\d{2})', 1), '') AS source_month, landed_at,
       COUNT(*) AS row_count,
       landed_at = MAX(landed_at) OVER (PARTITION BY source_file) AS is_latest
FROM landing GROUP BY source_file, landed_at
