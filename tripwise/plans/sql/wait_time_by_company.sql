SELECT hvfhs_company, COUNT(*) AS trips,
       AVG(CASE WHEN isnan(wait_minutes) THEN NULL ELSE wait_minutes END) AS mean_wait_minutes,
       quantile_cont(CASE WHEN isnan(wait_minutes) THEN NULL ELSE wait_minutes END, 0.5) AS median_wait_minutes,
       COUNT(*) FILTER (WHERE wait_minutes < 0) AS negative_waits
FROM trusted GROUP BY 1
