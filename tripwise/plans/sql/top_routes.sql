SELECT source_month, CAST(rank AS INTEGER) AS rank, PULocationID, DOLocationID, trips FROM (
  SELECT source_month, PULocationID, DOLocationID, trips,
         row_number() OVER (PARTITION BY source_month ORDER BY trips DESC, PULocationID, DOLocationID) AS rank
  FROM (
    SELECT source_month, PULocationID, DOLocationID, COUNT(*) AS trips FROM cleaned
    WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1, 2, 3
  ) AS p
) AS r WHERE rank <= 10
