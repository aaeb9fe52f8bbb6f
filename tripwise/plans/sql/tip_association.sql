-- The chi-square statistic as the sum over all cells of (observed - expected)^2 / expected.
, long AS (
    SELECT 'shared_match_flag' AS column_name, CAST(shared_match_flag AS VARCHAR) AS value, label FROM labelled
    UNION ALL SELECT 'congestion_surcharge_flag' AS column_name, CAST(congestion_surcharge_flag AS VARCHAR) AS value, label FROM labelled
    UNION ALL SELECT 'tolls_flag' AS column_name, CAST(tolls_flag AS VARCHAR) AS value, label FROM labelled
    UNION ALL SELECT 'airport_fee_flag' AS column_name, CAST(airport_fee_flag AS VARCHAR) AS value, label FROM labelled
    UNION ALL SELECT 'hvfhs_company' AS column_name, CAST(hvfhs_company AS VARCHAR) AS value, label FROM labelled
    UNION ALL SELECT 'PULocationBorough' AS column_name, CAST(PULocationBorough AS VARCHAR) AS value, label FROM labelled
    UNION ALL SELECT 'DOLocationBorough' AS column_name, CAST(DOLocationBorough AS VARCHAR) AS value, label FROM labelled
    UNION ALL SELECT 'day_type' AS column_name, CAST(day_type AS VARCHAR) AS value, label FROM labelled
    UNION ALL SELECT 'day_of_month' AS column_name, CAST(day_of_month AS VARCHAR) AS value, label FROM labelled
    UNION ALL SELECT 'month' AS column_name, CAST(month AS VARCHAR) AS value, label FROM labelled
    UNION ALL SELECT 'year' AS column_name, CAST(year AS VARCHAR) AS value, label FROM labelled
    UNION ALL SELECT 'request_hour' AS column_name, CAST(request_hour AS VARCHAR) AS value, label FROM labelled
), cells AS (
  SELECT v.column_name, v.value, l.label, v.n * l.n / CAST(t.n AS DOUBLE) AS expected,
         (SELECT COUNT(*) FROM long AS o WHERE o.column_name = v.column_name AND o.value = v.value AND o.label = l.label) AS observed
  FROM (SELECT column_name, value, COUNT(*) AS n FROM long WHERE value IS NOT NULL GROUP BY 1, 2) AS v
  JOIN (SELECT column_name, label, COUNT(*) AS n FROM long WHERE value IS NOT NULL GROUP BY 1, 2) AS l USING (column_name)
  JOIN (SELECT column_name, COUNT(*) AS n FROM long WHERE value IS NOT NULL GROUP BY 1) AS t USING (column_name)
), chi AS (
  SELECT column_name, SUM((observed - expected) ** 2 / expected) AS chi2 FROM cells
  GROUP BY column_name HAVING COUNT(DISTINCT value) > 1 AND COUNT(DISTINCT label) > 1
)
SELECT column_name, COUNT(value) AS rows, COUNT(DISTINCT value) AS categories, any_value(chi2) AS chi2,
       sqrt(any_value(chi2) / COUNT(value)) AS cramers_v
FROM long LEFT JOIN chi USING (column_name) GROUP BY column_name
