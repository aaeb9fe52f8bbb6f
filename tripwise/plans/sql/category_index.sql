SELECT column_name, value, frequency,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) - 1 AS INTEGER) AS category
FROM (
  SELECT column_name, value, COUNT(*) AS frequency FROM (
    SELECT 'shared_match_flag' AS column_name, shared_match_flag AS value FROM labelled
    UNION ALL SELECT 'congestion_surcharge_flag', congestion_surcharge_flag FROM labelled
    UNION ALL SELECT 'tolls_flag', tolls_flag FROM labelled
    UNION ALL SELECT 'airport_fee_flag', airport_fee_flag FROM labelled
    UNION ALL SELECT 'hvfhs_company', hvfhs_company FROM labelled
    UNION ALL SELECT 'PULocationBorough', PULocationBorough FROM labelled
    UNION ALL SELECT 'DOLocationBorough', DOLocationBorough FROM labelled
    UNION ALL SELECT 'day_type', day_type FROM labelled
  ) AS u WHERE value IS NOT NULL GROUP BY 1, 2
) AS c
