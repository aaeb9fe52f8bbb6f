, wm AS (
  SELECT CAST(trunc(CASE WHEN trip_miles IS NULL OR isnan(trip_miles) THEN 0e0 ELSE trip_miles END) AS BIGINT) AS v
  FROM landing_m WHERE source_month = '2019-02'
), q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM wm)
SELECT v AS whole_miles, COUNT(*) AS trips FROM wm, q
WHERE v < q1 - 1.5e0 * (q3 - q1) OR v > q3 + 1.5e0 * (q3 - q1)
GROUP BY v
