SELECT source_month, COUNT(*) AS source_rows, COUNT(*) AS landed_rows FROM landing_m GROUP BY 1
