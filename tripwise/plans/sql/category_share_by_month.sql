SELECT source_month, column_name, value, COUNT(*) AS rows,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY source_month, column_name) AS share
FROM (
  SELECT source_month, 'shared_match_flag' AS column_name, shared_match_flag AS value FROM trusted
  UNION ALL SELECT source_month, 'congestion_surcharge_flag', congestion_surcharge_flag FROM trusted
  UNION ALL SELECT source_month, 'tolls_flag', tolls_flag FROM trusted
  UNION ALL SELECT source_month, 'airport_fee_flag', airport_fee_flag FROM trusted
  UNION ALL SELECT source_month, 'hvfhs_company', hvfhs_company FROM trusted
  UNION ALL SELECT source_month, 'PULocationBorough', PULocationBorough FROM trusted
  UNION ALL SELECT source_month, 'DOLocationBorough', DOLocationBorough FROM trusted
  UNION ALL SELECT source_month, 'day_type', day_type FROM trusted
) AS u GROUP BY 1, 2, 3
