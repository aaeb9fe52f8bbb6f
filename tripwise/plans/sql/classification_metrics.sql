SELECT tn, fp, fn, tp,
       CAST(tp + tn AS DOUBLE) / NULLIF(tn + fp + fn + tp, 0) AS accuracy,
       CAST(tp AS DOUBLE) / NULLIF(tp + fp, 0) AS precision,
       CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0) AS recall,
       2 * (CAST(tp AS DOUBLE) / NULLIF(tp + fp, 0)) * (CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0))
         / NULLIF(CAST(tp AS DOUBLE) / NULLIF(tp + fp, 0) + CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0), 0) AS f1,
       CAST(greatest(tp + fn, tn + fp) AS DOUBLE) / NULLIF(tn + fp + fn + tp, 0) AS majority_share
FROM (
  SELECT COUNT(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         COUNT(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         COUNT(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         COUNT(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
  FROM scored
) AS c
