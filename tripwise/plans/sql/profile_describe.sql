-- Summary statistics per numeric and timestamp column of the landing rows.
SELECT 'request_datetime' AS column_name, COUNT(epoch_us("request_datetime") / 1e6) AS count, AVG(epoch_us("request_datetime")) / 1e6 AS mean, CAST(NULL AS DOUBLE) AS std, MIN(epoch_us("request_datetime") / 1e6) AS min, quantile_cont(epoch_us("request_datetime") / 1e6, 0.25) AS q1, quantile_cont(epoch_us("request_datetime") / 1e6, 0.5) AS median, quantile_cont(epoch_us("request_datetime") / 1e6, 0.75) AS q3, MAX(epoch_us("request_datetime") / 1e6) AS max FROM landing
UNION ALL
SELECT 'on_scene_datetime' AS column_name, COUNT(epoch_us("on_scene_datetime") / 1e6) AS count, AVG(epoch_us("on_scene_datetime")) / 1e6 AS mean, CAST(NULL AS DOUBLE) AS std, MIN(epoch_us("on_scene_datetime") / 1e6) AS min, quantile_cont(epoch_us("on_scene_datetime") / 1e6, 0.25) AS q1, quantile_cont(epoch_us("on_scene_datetime") / 1e6, 0.5) AS median, quantile_cont(epoch_us("on_scene_datetime") / 1e6, 0.75) AS q3, MAX(epoch_us("on_scene_datetime") / 1e6) AS max FROM landing
UNION ALL
SELECT 'pickup_datetime' AS column_name, COUNT(epoch_us("pickup_datetime") / 1e6) AS count, AVG(epoch_us("pickup_datetime")) / 1e6 AS mean, CAST(NULL AS DOUBLE) AS std, MIN(epoch_us("pickup_datetime") / 1e6) AS min, quantile_cont(epoch_us("pickup_datetime") / 1e6, 0.25) AS q1, quantile_cont(epoch_us("pickup_datetime") / 1e6, 0.5) AS median, quantile_cont(epoch_us("pickup_datetime") / 1e6, 0.75) AS q3, MAX(epoch_us("pickup_datetime") / 1e6) AS max FROM landing
UNION ALL
SELECT 'dropoff_datetime' AS column_name, COUNT(epoch_us("dropoff_datetime") / 1e6) AS count, AVG(epoch_us("dropoff_datetime")) / 1e6 AS mean, CAST(NULL AS DOUBLE) AS std, MIN(epoch_us("dropoff_datetime") / 1e6) AS min, quantile_cont(epoch_us("dropoff_datetime") / 1e6, 0.25) AS q1, quantile_cont(epoch_us("dropoff_datetime") / 1e6, 0.5) AS median, quantile_cont(epoch_us("dropoff_datetime") / 1e6, 0.75) AS q3, MAX(epoch_us("dropoff_datetime") / 1e6) AS max FROM landing
UNION ALL
SELECT 'PULocationID' AS column_name, COUNT(CASE WHEN isnan(CAST("PULocationID" AS DOUBLE)) THEN NULL ELSE CAST("PULocationID" AS DOUBLE) END) AS count, AVG(CASE WHEN isnan(CAST("PULocationID" AS DOUBLE)) THEN NULL ELSE CAST("PULocationID" AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN isnan(CAST("PULocationID" AS DOUBLE)) THEN NULL ELSE CAST("PULocationID" AS DOUBLE) END) AS std, MIN(CASE WHEN isnan(CAST("PULocationID" AS DOUBLE)) THEN NULL ELSE CAST("PULocationID" AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST("PULocationID" AS DOUBLE)) THEN NULL ELSE CAST("PULocationID" AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(CAST("PULocationID" AS DOUBLE)) THEN NULL ELSE CAST("PULocationID" AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN isnan(CAST("PULocationID" AS DOUBLE)) THEN NULL ELSE CAST("PULocationID" AS DOUBLE) END, 0.75) AS q3, MAX(CASE WHEN isnan(CAST("PULocationID" AS DOUBLE)) THEN NULL ELSE CAST("PULocationID" AS DOUBLE) END) AS max FROM landing
UNION ALL
SELECT 'DOLocationID' AS column_name, COUNT(CASE WHEN isnan(CAST("DOLocationID" AS DOUBLE)) THEN NULL ELSE CAST("DOLocationID" AS DOUBLE) END) AS count, AVG(CASE WHEN isnan(CAST("DOLocationID" AS DOUBLE)) THEN NULL ELSE CAST("DOLocationID" AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN isnan(CAST("DOLocationID" AS DOUBLE)) THEN NULL ELSE CAST("DOLocationID" AS DOUBLE) END) AS std, MIN(CASE WHEN isnan(CAST("DOLocationID" AS DOUBLE)) THEN NULL ELSE CAST("DOLocationID" AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST("DOLocationID" AS DOUBLE)) THEN NULL ELSE CAST("DOLocationID" AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(CAST("DOLocationID" AS DOUBLE)) THEN NULL ELSE CAST("DOLocationID" AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN isnan(CAST("DOLocationID" AS DOUBLE)) THEN NULL ELSE CAST("DOLocationID" AS DOUBLE) END, 0.75) AS q3, MAX(CASE WHEN isnan(CAST("DOLocationID" AS DOUBLE)) THEN NULL ELSE CAST("DOLocationID" AS DOUBLE) END) AS max FROM landing
UNION ALL
SELECT 'trip_miles' AS column_name, COUNT(CASE WHEN isnan(CAST("trip_miles" AS DOUBLE)) THEN NULL ELSE CAST("trip_miles" AS DOUBLE) END) AS count, AVG(CASE WHEN isnan(CAST("trip_miles" AS DOUBLE)) THEN NULL ELSE CAST("trip_miles" AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN isnan(CAST("trip_miles" AS DOUBLE)) THEN NULL ELSE CAST("trip_miles" AS DOUBLE) END) AS std, MIN(CASE WHEN isnan(CAST("trip_miles" AS DOUBLE)) THEN NULL ELSE CAST("trip_miles" AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST("trip_miles" AS DOUBLE)) THEN NULL ELSE CAST("trip_miles" AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(CAST("trip_miles" AS DOUBLE)) THEN NULL ELSE CAST("trip_miles" AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN isnan(CAST("trip_miles" AS DOUBLE)) THEN NULL ELSE CAST("trip_miles" AS DOUBLE) END, 0.75) AS q3, MAX(CASE WHEN isnan(CAST("trip_miles" AS DOUBLE)) THEN NULL ELSE CAST("trip_miles" AS DOUBLE) END) AS max FROM landing
UNION ALL
SELECT 'trip_time' AS column_name, COUNT(CASE WHEN isnan(CAST("trip_time" AS DOUBLE)) THEN NULL ELSE CAST("trip_time" AS DOUBLE) END) AS count, AVG(CASE WHEN isnan(CAST("trip_time" AS DOUBLE)) THEN NULL ELSE CAST("trip_time" AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN isnan(CAST("trip_time" AS DOUBLE)) THEN NULL ELSE CAST("trip_time" AS DOUBLE) END) AS std, MIN(CASE WHEN isnan(CAST("trip_time" AS DOUBLE)) THEN NULL ELSE CAST("trip_time" AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST("trip_time" AS DOUBLE)) THEN NULL ELSE CAST("trip_time" AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(CAST("trip_time" AS DOUBLE)) THEN NULL ELSE CAST("trip_time" AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN isnan(CAST("trip_time" AS DOUBLE)) THEN NULL ELSE CAST("trip_time" AS DOUBLE) END, 0.75) AS q3, MAX(CASE WHEN isnan(CAST("trip_time" AS DOUBLE)) THEN NULL ELSE CAST("trip_time" AS DOUBLE) END) AS max FROM landing
UNION ALL
SELECT 'base_passenger_fare' AS column_name, COUNT(CASE WHEN isnan(CAST("base_passenger_fare" AS DOUBLE)) THEN NULL ELSE CAST("base_passenger_fare" AS DOUBLE) END) AS count, AVG(CASE WHEN isnan(CAST("base_passenger_fare" AS DOUBLE)) THEN NULL ELSE CAST("base_passenger_fare" AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN isnan(CAST("base_passenger_fare" AS DOUBLE)) THEN NULL ELSE CAST("base_passenger_fare" AS DOUBLE) END) AS std, MIN(CASE WHEN isnan(CAST("base_passenger_fare" AS DOUBLE)) THEN NULL ELSE CAST("base_passenger_fare" AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST("base_passenger_fare" AS DOUBLE)) THEN NULL ELSE CAST("base_passenger_fare" AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(CAST("base_passenger_fare" AS DOUBLE)) THEN NULL ELSE CAST("base_passenger_fare" AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN isnan(CAST("base_passenger_fare" AS DOUBLE)) THEN NULL ELSE CAST("base_passenger_fare" AS DOUBLE) END, 0.75) AS q3, MAX(CASE WHEN isnan(CAST("base_passenger_fare" AS DOUBLE)) THEN NULL ELSE CAST("base_passenger_fare" AS DOUBLE) END) AS max FROM landing
UNION ALL
SELECT 'tolls' AS column_name, COUNT(CASE WHEN isnan(CAST("tolls" AS DOUBLE)) THEN NULL ELSE CAST("tolls" AS DOUBLE) END) AS count, AVG(CASE WHEN isnan(CAST("tolls" AS DOUBLE)) THEN NULL ELSE CAST("tolls" AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN isnan(CAST("tolls" AS DOUBLE)) THEN NULL ELSE CAST("tolls" AS DOUBLE) END) AS std, MIN(CASE WHEN isnan(CAST("tolls" AS DOUBLE)) THEN NULL ELSE CAST("tolls" AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST("tolls" AS DOUBLE)) THEN NULL ELSE CAST("tolls" AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(CAST("tolls" AS DOUBLE)) THEN NULL ELSE CAST("tolls" AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN isnan(CAST("tolls" AS DOUBLE)) THEN NULL ELSE CAST("tolls" AS DOUBLE) END, 0.75) AS q3, MAX(CASE WHEN isnan(CAST("tolls" AS DOUBLE)) THEN NULL ELSE CAST("tolls" AS DOUBLE) END) AS max FROM landing
UNION ALL
SELECT 'bcf' AS column_name, COUNT(CASE WHEN isnan(CAST("bcf" AS DOUBLE)) THEN NULL ELSE CAST("bcf" AS DOUBLE) END) AS count, AVG(CASE WHEN isnan(CAST("bcf" AS DOUBLE)) THEN NULL ELSE CAST("bcf" AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN isnan(CAST("bcf" AS DOUBLE)) THEN NULL ELSE CAST("bcf" AS DOUBLE) END) AS std, MIN(CASE WHEN isnan(CAST("bcf" AS DOUBLE)) THEN NULL ELSE CAST("bcf" AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST("bcf" AS DOUBLE)) THEN NULL ELSE CAST("bcf" AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(CAST("bcf" AS DOUBLE)) THEN NULL ELSE CAST("bcf" AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN isnan(CAST("bcf" AS DOUBLE)) THEN NULL ELSE CAST("bcf" AS DOUBLE) END, 0.75) AS q3, MAX(CASE WHEN isnan(CAST("bcf" AS DOUBLE)) THEN NULL ELSE CAST("bcf" AS DOUBLE) END) AS max FROM landing
UNION ALL
SELECT 'sales_tax' AS column_name, COUNT(CASE WHEN isnan(CAST("sales_tax" AS DOUBLE)) THEN NULL ELSE CAST("sales_tax" AS DOUBLE) END) AS count, AVG(CASE WHEN isnan(CAST("sales_tax" AS DOUBLE)) THEN NULL ELSE CAST("sales_tax" AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN isnan(CAST("sales_tax" AS DOUBLE)) THEN NULL ELSE CAST("sales_tax" AS DOUBLE) END) AS std, MIN(CASE WHEN isnan(CAST("sales_tax" AS DOUBLE)) THEN NULL ELSE CAST("sales_tax" AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST("sales_tax" AS DOUBLE)) THEN NULL ELSE CAST("sales_tax" AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(CAST("sales_tax" AS DOUBLE)) THEN NULL ELSE CAST("sales_tax" AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN isnan(CAST("sales_tax" AS DOUBLE)) THEN NULL ELSE CAST("sales_tax" AS DOUBLE) END, 0.75) AS q3, MAX(CASE WHEN isnan(CAST("sales_tax" AS DOUBLE)) THEN NULL ELSE CAST("sales_tax" AS DOUBLE) END) AS max FROM landing
UNION ALL
SELECT 'congestion_surcharge' AS column_name, COUNT(CASE WHEN isnan(CAST("congestion_surcharge" AS DOUBLE)) THEN NULL ELSE CAST("congestion_surcharge" AS DOUBLE) END) AS count, AVG(CASE WHEN isnan(CAST("congestion_surcharge" AS DOUBLE)) THEN NULL ELSE CAST("congestion_surcharge" AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN isnan(CAST("congestion_surcharge" AS DOUBLE)) THEN NULL ELSE CAST("congestion_surcharge" AS DOUBLE) END) AS std, MIN(CASE WHEN isnan(CAST("congestion_surcharge" AS DOUBLE)) THEN NULL ELSE CAST("congestion_surcharge" AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST("congestion_surcharge" AS DOUBLE)) THEN NULL ELSE CAST("congestion_surcharge" AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(CAST("congestion_surcharge" AS DOUBLE)) THEN NULL ELSE CAST("congestion_surcharge" AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN isnan(CAST("congestion_surcharge" AS DOUBLE)) THEN NULL ELSE CAST("congestion_surcharge" AS DOUBLE) END, 0.75) AS q3, MAX(CASE WHEN isnan(CAST("congestion_surcharge" AS DOUBLE)) THEN NULL ELSE CAST("congestion_surcharge" AS DOUBLE) END) AS max FROM landing
UNION ALL
SELECT 'airport_fee' AS column_name, COUNT(CASE WHEN isnan(CAST("airport_fee" AS DOUBLE)) THEN NULL ELSE CAST("airport_fee" AS DOUBLE) END) AS count, AVG(CASE WHEN isnan(CAST("airport_fee" AS DOUBLE)) THEN NULL ELSE CAST("airport_fee" AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN isnan(CAST("airport_fee" AS DOUBLE)) THEN NULL ELSE CAST("airport_fee" AS DOUBLE) END) AS std, MIN(CASE WHEN isnan(CAST("airport_fee" AS DOUBLE)) THEN NULL ELSE CAST("airport_fee" AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST("airport_fee" AS DOUBLE)) THEN NULL ELSE CAST("airport_fee" AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(CAST("airport_fee" AS DOUBLE)) THEN NULL ELSE CAST("airport_fee" AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN isnan(CAST("airport_fee" AS DOUBLE)) THEN NULL ELSE CAST("airport_fee" AS DOUBLE) END, 0.75) AS q3, MAX(CASE WHEN isnan(CAST("airport_fee" AS DOUBLE)) THEN NULL ELSE CAST("airport_fee" AS DOUBLE) END) AS max FROM landing
UNION ALL
SELECT 'tips' AS column_name, COUNT(CASE WHEN isnan(CAST("tips" AS DOUBLE)) THEN NULL ELSE CAST("tips" AS DOUBLE) END) AS count, AVG(CASE WHEN isnan(CAST("tips" AS DOUBLE)) THEN NULL ELSE CAST("tips" AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN isnan(CAST("tips" AS DOUBLE)) THEN NULL ELSE CAST("tips" AS DOUBLE) END) AS std, MIN(CASE WHEN isnan(CAST("tips" AS DOUBLE)) THEN NULL ELSE CAST("tips" AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST("tips" AS DOUBLE)) THEN NULL ELSE CAST("tips" AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(CAST("tips" AS DOUBLE)) THEN NULL ELSE CAST("tips" AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN isnan(CAST("tips" AS DOUBLE)) THEN NULL ELSE CAST("tips" AS DOUBLE) END, 0.75) AS q3, MAX(CASE WHEN isnan(CAST("tips" AS DOUBLE)) THEN NULL ELSE CAST("tips" AS DOUBLE) END) AS max FROM landing
UNION ALL
SELECT 'driver_pay' AS column_name, COUNT(CASE WHEN isnan(CAST("driver_pay" AS DOUBLE)) THEN NULL ELSE CAST("driver_pay" AS DOUBLE) END) AS count, AVG(CASE WHEN isnan(CAST("driver_pay" AS DOUBLE)) THEN NULL ELSE CAST("driver_pay" AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN isnan(CAST("driver_pay" AS DOUBLE)) THEN NULL ELSE CAST("driver_pay" AS DOUBLE) END) AS std, MIN(CASE WHEN isnan(CAST("driver_pay" AS DOUBLE)) THEN NULL ELSE CAST("driver_pay" AS DOUBLE) END) AS min, quantile_cont(CASE WHEN isnan(CAST("driver_pay" AS DOUBLE)) THEN NULL ELSE CAST("driver_pay" AS DOUBLE) END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(CAST("driver_pay" AS DOUBLE)) THEN NULL ELSE CAST("driver_pay" AS DOUBLE) END, 0.5) AS median, quantile_cont(CASE WHEN isnan(CAST("driver_pay" AS DOUBLE)) THEN NULL ELSE CAST("driver_pay" AS DOUBLE) END, 0.75) AS q3, MAX(CASE WHEN isnan(CAST("driver_pay" AS DOUBLE)) THEN NULL ELSE CAST("driver_pay" AS DOUBLE) END) AS max FROM landing
UNION ALL
SELECT 'landed_at' AS column_name, COUNT(epoch_us("landed_at") / 1e6) AS count, AVG(epoch_us("landed_at")) / 1e6 AS mean, CAST(NULL AS DOUBLE) AS std, MIN(epoch_us("landed_at") / 1e6) AS min, quantile_cont(epoch_us("landed_at") / 1e6, 0.25) AS q1, quantile_cont(epoch_us("landed_at") / 1e6, 0.5) AS median, quantile_cont(epoch_us("landed_at") / 1e6, 0.75) AS q3, MAX(epoch_us("landed_at") / 1e6) AS max FROM landing
