, fares AS (
  SELECT source_month, CASE WHEN isnan(base_passenger_fare) THEN NULL ELSE base_passenger_fare END AS fare FROM landing_m
), q AS (
  SELECT source_month, quantile_cont(fare, 0.25) AS q1, quantile_cont(fare, 0.75) AS q3
  FROM fares WHERE fare > 0 GROUP BY 1
)
SELECT f.source_month, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE f.fare IS NULL) AS missing_fares,
       COUNT(*) FILTER (WHERE f.fare <= 0) AS non_positive_fares,
       ANY_VALUE(q.q1) AS q1, ANY_VALUE(q.q3) AS q3, ANY_VALUE(q.q3 + 3e0 * (q.q3 - q.q1)) AS upper_fence,
       COUNT(*) FILTER (WHERE f.fare > q.q3 + 3e0 * (q.q3 - q.q1)) AS above_fence
FROM fares AS f LEFT JOIN q ON f.source_month = q.source_month
GROUP BY f.source_month
