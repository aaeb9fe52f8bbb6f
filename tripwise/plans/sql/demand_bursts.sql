, requests AS (
  SELECT DISTINCT hvfhs_license_num, PULocationID, DOLocationID, request_datetime FROM landing
  WHERE request_datetime IS NOT NULL AND PULocationID IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN epoch_us(request_datetime) - epoch_us(LAG(request_datetime) OVER w) < 600000000 THEN 0 ELSE 1 END AS begins
  FROM requests WINDOW w AS (PARTITION BY PULocationID ORDER BY request_datetime)
), numbered AS (
  SELECT *, SUM(begins) OVER (PARTITION BY PULocationID ORDER BY request_datetime, begins DESC ROWS UNBOUNDED PRECEDING) AS run
  FROM marked
)
SELECT PULocationID, MIN(request_datetime) AS first_request, MAX(request_datetime) AS last_request, COUNT(*) AS requests
FROM numbered GROUP BY PULocationID, run HAVING COUNT(*) > 1
