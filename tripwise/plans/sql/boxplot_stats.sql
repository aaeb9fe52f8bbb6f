, wm AS (
  SELECT CAST(trunc(CASE WHEN trip_miles IS NULL OR isnan(trip_miles) THEN 0e0 ELSE trip_miles END) AS BIGINT) AS v
  FROM landing_m WHERE source_month = '2019-02'
), q AS (
  SELECT COUNT(*) AS rows, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM wm
)
SELECT rows, q1, median, q3, q3 - q1 AS iqr,
       (SELECT MIN(v) FROM wm WHERE v >= q.q1 - 1.5e0 * (q.q3 - q.q1)) AS lower_whisker,
       (SELECT MAX(v) FROM wm WHERE v <= q.q3 + 1.5e0 * (q.q3 - q.q1)) AS upper_whisker
FROM q
