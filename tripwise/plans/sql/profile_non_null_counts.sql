-- Non-missing values per column of each trip table.
SELECT table_name, column_name, non_missing FROM (
SELECT 'fhv_trips' AS table_name, 1 AS position, 'hvfhs_license_num' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE NOT ("hvfhs_license_num" IS NULL)) AS non_missing, COUNT(*) AS rows FROM fhv_trips
UNION ALL
SELECT 'fhv_trips' AS table_name, 2 AS position, 'dispatching_base_num' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE NOT ("dispatching_base_num" IS NULL)) AS non_missing, COUNT(*) AS rows FROM fhv_trips
UNION ALL
SELECT 'fhv_trips' AS table_name, 3 AS position, 'originating_base_num' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE NOT ("originating_base_num" IS NULL)) AS non_missing, COUNT(*) AS rows FROM fhv_trips
UNION ALL
SELECT 'fhv_trips' AS table_name, 4 AS position, 'request_datetime' AS column_name, 'timestamp_ntz' AS data_type, COUNT(*) FILTER (WHERE NOT ("request_datetime" IS NULL)) AS non_missing, COUNT(*) AS rows FROM fhv_trips
UNION ALL
SELECT 'fhv_trips' AS table_name, 5 AS position, 'on_scene_datetime' AS column_name, 'timestamp_ntz' AS data_type, COUNT(*) FILTER (WHERE NOT ("on_scene_datetime" IS NULL)) AS non_missing, COUNT(*) AS rows FROM fhv_trips
UNION ALL
SELECT 'fhv_trips' AS table_name, 6 AS position, 'pickup_datetime' AS column_name, 'timestamp_ntz' AS data_type, COUNT(*) FILTER (WHERE NOT ("pickup_datetime" IS NULL)) AS non_missing, COUNT(*) AS rows FROM fhv_trips
UNION ALL
SELECT 'fhv_trips' AS table_name, 7 AS position, 'dropoff_datetime' AS column_name, 'timestamp_ntz' AS data_type, COUNT(*) FILTER (WHERE NOT ("dropoff_datetime" IS NULL)) AS non_missing, COUNT(*) AS rows FROM fhv_trips
UNION ALL
SELECT 'fhv_trips' AS table_name, 8 AS position, 'PULocationID' AS column_name, 'bigint' AS data_type, COUNT(*) FILTER (WHERE NOT ("PULocationID" IS NULL)) AS non_missing, COUNT(*) AS rows FROM fhv_trips
UNION ALL
SELECT 'fhv_trips' AS table_name, 9 AS position, 'DOLocationID' AS column_name, 'bigint' AS data_type, COUNT(*) FILTER (WHERE NOT ("DOLocationID" IS NULL)) AS non_missing, COUNT(*) AS rows FROM fhv_trips
UNION ALL
SELECT 'fhv_trips' AS table_name, 10 AS position, 'trip_miles' AS column_name, 'double' AS data_type, COUNT(*) FILTER (WHERE NOT ("trip_miles" IS NULL OR isnan("trip_miles"))) AS non_missing, COUNT(*) AS rows FROM fhv_trips
UNION ALL
SELECT 'fhv_trips' AS table_name, 11 AS position, 'trip_time' AS column_name, 'bigint' AS data_type, COUNT(*) FILTER (WHERE NOT ("trip_time" IS NULL)) AS non_missing, COUNT(*) AS rows FROM fhv_trips
UNION ALL
SELECT 'fhv_trips' AS table_name, 12 AS position, 'base_passenger_fare' AS column_name, 'double' AS data_type, COUNT(*) FILTER (WHERE NOT ("base_passenger_fare" IS NULL OR isnan("base_passenger_fare"))) AS non_missing, COUNT(*) AS rows FROM fhv_trips
UNION ALL
SELECT 'fhv_trips' AS table_name, 13 AS position, 'tolls' AS column_name, 'double' AS data_type, COUNT(*) FILTER (WHERE NOT ("tolls" IS NULL OR isnan("tolls"))) AS non_missing, COUNT(*) AS rows FROM fhv_trips
UNION ALL
SELECT 'fhv_trips' AS table_name, 14 AS position, 'bcf' AS column_name, 'double' AS data_type, COUNT(*) FILTER (WHERE NOT ("bcf" IS NULL OR isnan("bcf"))) AS non_missing, COUNT(*) AS rows FROM fhv_trips
UNION ALL
SELECT 'fhv_trips' AS table_name, 15 AS position, 'sales_tax' AS column_name, 'double' AS data_type, COUNT(*) FILTER (WHERE NOT ("sales_tax" IS NULL OR isnan("sales_tax"))) AS non_missing, COUNT(*) AS rows FROM fhv_trips
UNION ALL
SELECT 'fhv_trips' AS table_name, 16 AS position, 'congestion_surcharge' AS column_name, 'double' AS data_type, COUNT(*) FILTER (WHERE NOT ("congestion_surcharge" IS NULL OR isnan("congestion_surcharge"))) AS non_missing, COUNT(*) AS rows FROM fhv_trips
UNION ALL
SELECT 'fhv_trips' AS table_name, 17 AS position, 'airport_fee' AS column_name, 'double' AS data_type, COUNT(*) FILTER (WHERE NOT ("airport_fee" IS NULL OR isnan("airport_fee"))) AS non_missing, COUNT(*) AS rows FROM fhv_trips
UNION ALL
SELECT 'fhv_trips' AS table_name, 18 AS position, 'tips' AS column_name, 'double' AS data_type, COUNT(*) FILTER (WHERE NOT ("tips" IS NULL OR isnan("tips"))) AS non_missing, COUNT(*) AS rows FROM fhv_trips
UNION ALL
SELECT 'fhv_trips' AS table_name, 19 AS position, 'driver_pay' AS column_name, 'double' AS data_type, COUNT(*) FILTER (WHERE NOT ("driver_pay" IS NULL OR isnan("driver_pay"))) AS non_missing, COUNT(*) AS rows FROM fhv_trips
UNION ALL
SELECT 'fhv_trips' AS table_name, 20 AS position, 'shared_request_flag' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE NOT ("shared_request_flag" IS NULL)) AS non_missing, COUNT(*) AS rows FROM fhv_trips
UNION ALL
SELECT 'fhv_trips' AS table_name, 21 AS position, 'shared_match_flag' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE NOT ("shared_match_flag" IS NULL)) AS non_missing, COUNT(*) AS rows FROM fhv_trips
UNION ALL
SELECT 'fhv_trips' AS table_name, 22 AS position, 'access_a_ride_flag' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE NOT ("access_a_ride_flag" IS NULL)) AS non_missing, COUNT(*) AS rows FROM fhv_trips
UNION ALL
SELECT 'fhv_trips' AS table_name, 23 AS position, 'wav_request_flag' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE NOT ("wav_request_flag" IS NULL)) AS non_missing, COUNT(*) AS rows FROM fhv_trips
UNION ALL
SELECT 'fhv_trips' AS table_name, 24 AS position, 'wav_match_flag' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE NOT ("wav_match_flag" IS NULL)) AS non_missing, COUNT(*) AS rows FROM fhv_trips
UNION ALL
SELECT 'fhv_trips' AS table_name, 25 AS position, 'source_file' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE NOT ("source_file" IS NULL)) AS non_missing, COUNT(*) AS rows FROM fhv_trips
UNION ALL
SELECT 'fhv_trips' AS table_name, 26 AS position, 'landed_at' AS column_name, 'timestamp_ntz' AS data_type, COUNT(*) FILTER (WHERE NOT ("landed_at" IS NULL)) AS non_missing, COUNT(*) AS rows FROM fhv_trips
UNION ALL
SELECT 'fhv_trips_legacy' AS table_name, 1 AS position, 'hvfhs_license_num' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE NOT ("hvfhs_license_num" IS NULL)) AS non_missing, COUNT(*) AS rows FROM fhv_trips_legacy
UNION ALL
SELECT 'fhv_trips_legacy' AS table_name, 2 AS position, 'dispatching_base_num' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE NOT ("dispatching_base_num" IS NULL)) AS non_missing, COUNT(*) AS rows FROM fhv_trips_legacy
UNION ALL
SELECT 'fhv_trips_legacy' AS table_name, 3 AS position, 'pickup_datetime' AS column_name, 'timestamp_ntz' AS data_type, COUNT(*) FILTER (WHERE NOT ("pickup_datetime" IS NULL)) AS non_missing, COUNT(*) AS rows FROM fhv_trips_legacy
UNION ALL
SELECT 'fhv_trips_legacy' AS table_name, 4 AS position, 'dropoff_datetime' AS column_name, 'timestamp_ntz' AS data_type, COUNT(*) FILTER (WHERE NOT ("dropoff_datetime" IS NULL)) AS non_missing, COUNT(*) AS rows FROM fhv_trips_legacy
UNION ALL
SELECT 'fhv_trips_legacy' AS table_name, 5 AS position, 'PULocationID' AS column_name, 'int' AS data_type, COUNT(*) FILTER (WHERE NOT ("PULocationID" IS NULL)) AS non_missing, COUNT(*) AS rows FROM fhv_trips_legacy
UNION ALL
SELECT 'fhv_trips_legacy' AS table_name, 6 AS position, 'DOLocationID' AS column_name, 'int' AS data_type, COUNT(*) FILTER (WHERE NOT ("DOLocationID" IS NULL)) AS non_missing, COUNT(*) AS rows FROM fhv_trips_legacy
UNION ALL
SELECT 'fhv_trips_legacy' AS table_name, 7 AS position, 'originating_base_num' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE NOT ("originating_base_num" IS NULL)) AS non_missing, COUNT(*) AS rows FROM fhv_trips_legacy
UNION ALL
SELECT 'fhv_trips_legacy' AS table_name, 8 AS position, 'request_datetime' AS column_name, 'timestamp_ntz' AS data_type, COUNT(*) FILTER (WHERE NOT ("request_datetime" IS NULL)) AS non_missing, COUNT(*) AS rows FROM fhv_trips_legacy
UNION ALL
SELECT 'fhv_trips_legacy' AS table_name, 9 AS position, 'on_scene_datetime' AS column_name, 'timestamp_ntz' AS data_type, COUNT(*) FILTER (WHERE NOT ("on_scene_datetime" IS NULL)) AS non_missing, COUNT(*) AS rows FROM fhv_trips_legacy
UNION ALL
SELECT 'fhv_trips_legacy' AS table_name, 10 AS position, 'trip_miles' AS column_name, 'double' AS data_type, COUNT(*) FILTER (WHERE NOT ("trip_miles" IS NULL OR isnan("trip_miles"))) AS non_missing, COUNT(*) AS rows FROM fhv_trips_legacy
UNION ALL
SELECT 'fhv_trips_legacy' AS table_name, 11 AS position, 'trip_time' AS column_name, 'bigint' AS data_type, COUNT(*) FILTER (WHERE NOT ("trip_time" IS NULL)) AS non_missing, COUNT(*) AS rows FROM fhv_trips_legacy
UNION ALL
SELECT 'fhv_trips_legacy' AS table_name, 12 AS position, 'base_passenger_fare' AS column_name, 'double' AS data_type, COUNT(*) FILTER (WHERE NOT ("base_passenger_fare" IS NULL OR isnan("base_passenger_fare"))) AS non_missing, COUNT(*) AS rows FROM fhv_trips_legacy
UNION ALL
SELECT 'fhv_trips_legacy' AS table_name, 13 AS position, 'tolls' AS column_name, 'double' AS data_type, COUNT(*) FILTER (WHERE NOT ("tolls" IS NULL OR isnan("tolls"))) AS non_missing, COUNT(*) AS rows FROM fhv_trips_legacy
UNION ALL
SELECT 'fhv_trips_legacy' AS table_name, 14 AS position, 'bcf' AS column_name, 'double' AS data_type, COUNT(*) FILTER (WHERE NOT ("bcf" IS NULL OR isnan("bcf"))) AS non_missing, COUNT(*) AS rows FROM fhv_trips_legacy
UNION ALL
SELECT 'fhv_trips_legacy' AS table_name, 15 AS position, 'sales_tax' AS column_name, 'double' AS data_type, COUNT(*) FILTER (WHERE NOT ("sales_tax" IS NULL OR isnan("sales_tax"))) AS non_missing, COUNT(*) AS rows FROM fhv_trips_legacy
UNION ALL
SELECT 'fhv_trips_legacy' AS table_name, 16 AS position, 'congestion_surcharge' AS column_name, 'double' AS data_type, COUNT(*) FILTER (WHERE NOT ("congestion_surcharge" IS NULL OR isnan("congestion_surcharge"))) AS non_missing, COUNT(*) AS rows FROM fhv_trips_legacy
UNION ALL
SELECT 'fhv_trips_legacy' AS table_name, 17 AS position, 'airport_fee' AS column_name, 'double' AS data_type, COUNT(*) FILTER (WHERE NOT ("airport_fee" IS NULL OR isnan("airport_fee"))) AS non_missing, COUNT(*) AS rows FROM fhv_trips_legacy
UNION ALL
SELECT 'fhv_trips_legacy' AS table_name, 18 AS position, 'tips' AS column_name, 'double' AS data_type, COUNT(*) FILTER (WHERE NOT ("tips" IS NULL OR isnan("tips"))) AS non_missing, COUNT(*) AS rows FROM fhv_trips_legacy
UNION ALL
SELECT 'fhv_trips_legacy' AS table_name, 19 AS position, 'driver_pay' AS column_name, 'double' AS data_type, COUNT(*) FILTER (WHERE NOT ("driver_pay" IS NULL OR isnan("driver_pay"))) AS non_missing, COUNT(*) AS rows FROM fhv_trips_legacy
UNION ALL
SELECT 'fhv_trips_legacy' AS table_name, 20 AS position, 'shared_request_flag' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE NOT ("shared_request_flag" IS NULL)) AS non_missing, COUNT(*) AS rows FROM fhv_trips_legacy
UNION ALL
SELECT 'fhv_trips_legacy' AS table_name, 21 AS position, 'shared_match_flag' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE NOT ("shared_match_flag" IS NULL)) AS non_missing, COUNT(*) AS rows FROM fhv_trips_legacy
UNION ALL
SELECT 'fhv_trips_legacy' AS table_name, 22 AS position, 'access_a_ride_flag' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE NOT ("access_a_ride_flag" IS NULL)) AS non_missing, COUNT(*) AS rows FROM fhv_trips_legacy
UNION ALL
SELECT 'fhv_trips_legacy' AS table_name, 23 AS position, 'wav_request_flag' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE NOT ("wav_request_flag" IS NULL)) AS non_missing, COUNT(*) AS rows FROM fhv_trips_legacy
UNION ALL
SELECT 'fhv_trips_legacy' AS table_name, 24 AS position, 'wav_match_flag' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE NOT ("wav_match_flag" IS NULL)) AS non_missing, COUNT(*) AS rows FROM fhv_trips_legacy
UNION ALL
SELECT 'fhv_trips_legacy' AS table_name, 25 AS position, 'source_file' AS column_name, 'string' AS data_type, COUNT(*) FILTER (WHERE NOT ("source_file" IS NULL)) AS non_missing, COUNT(*) AS rows FROM fhv_trips_legacy
UNION ALL
SELECT 'fhv_trips_legacy' AS table_name, 26 AS position, 'landed_at' AS column_name, 'timestamp_ntz' AS data_type, COUNT(*) FILTER (WHERE NOT ("landed_at" IS NULL)) AS non_missing, COUNT(*) AS rows FROM fhv_trips_legacy
) AS p
