SELECT source_month, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE request_datetime < CAST(source_month || '-01 00:00:00' AS TIMESTAMP)) AS late_rows,
       COUNT(*) FILTER (WHERE request_datetime IS NULL) AS null_request_rows,
       MIN(request_datetime) AS earliest_request
FROM landing_m GROUP BY 1
