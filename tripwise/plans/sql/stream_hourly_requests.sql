SELECT date_trunc('hour', request_datetime) AS window_start, COUNT(*) AS requests
FROM landing WHERE request_datetime IS NOT NULL GROUP BY 1
