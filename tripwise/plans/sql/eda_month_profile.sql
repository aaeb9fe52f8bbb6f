-- Column profile of the landed 2019-02 file (all copies and repeats).
, month_rows AS (SELECT * FROM landing_m WHERE source_month = '2019-02')
SELECT 1 AS position, 'hvfhs_license_num' AS column_name, 'string' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT ("hvfhs_license_num" IS NULL)) AS non_missing, COUNT(*) FILTER (WHERE "hvfhs_license_num" IS NULL) AS missing FROM month_rows
UNION ALL
SELECT 2 AS position, 'dispatching_base_num' AS column_name, 'string' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT ("dispatching_base_num" IS NULL)) AS non_missing, COUNT(*) FILTER (WHERE "dispatching_base_num" IS NULL) AS missing FROM month_rows
UNION ALL
SELECT 3 AS position, 'originating_base_num' AS column_name, 'string' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT ("originating_base_num" IS NULL)) AS non_missing, COUNT(*) FILTER (WHERE "originating_base_num" IS NULL) AS missing FROM month_rows
UNION ALL
SELECT 4 AS position, 'request_datetime' AS column_name, 'timestamp_ntz' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT ("request_datetime" IS NULL)) AS non_missing, COUNT(*) FILTER (WHERE "request_datetime" IS NULL) AS missing FROM month_rows
UNION ALL
SELECT 5 AS position, 'on_scene_datetime' AS column_name, 'timestamp_ntz' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT ("on_scene_datetime" IS NULL)) AS non_missing, COUNT(*) FILTER (WHERE "on_scene_datetime" IS NULL) AS missing FROM month_rows
UNION ALL
SELECT 6 AS position, 'pickup_datetime' AS column_name, 'timestamp_ntz' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT ("pickup_datetime" IS NULL)) AS non_missing, COUNT(*) FILTER (WHERE "pickup_datetime" IS NULL) AS missing FROM month_rows
UNION ALL
SELECT 7 AS position, 'dropoff_datetime' AS column_name, 'timestamp_ntz' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT ("dropoff_datetime" IS NULL)) AS non_missing, COUNT(*) FILTER (WHERE "dropoff_datetime" IS NULL) AS missing FROM month_rows
UNION ALL
SELECT 8 AS position, 'PULocationID' AS column_name, 'bigint' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT ("PULocationID" IS NULL)) AS non_missing, COUNT(*) FILTER (WHERE "PULocationID" IS NULL) AS missing FROM month_rows
UNION ALL
SELECT 9 AS position, 'DOLocationID' AS column_name, 'bigint' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT ("DOLocationID" IS NULL)) AS non_missing, COUNT(*) FILTER (WHERE "DOLocationID" IS NULL) AS missing FROM month_rows
UNION ALL
SELECT 10 AS position, 'trip_miles' AS column_name, 'double' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT ("trip_miles" IS NULL OR isnan("trip_miles"))) AS non_missing, COUNT(*) FILTER (WHERE "trip_miles" IS NULL OR isnan("trip_miles")) AS missing FROM month_rows
UNION ALL
SELECT 11 AS position, 'trip_time' AS column_name, 'bigint' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT ("trip_time" IS NULL)) AS non_missing, COUNT(*) FILTER (WHERE "trip_time" IS NULL) AS missing FROM month_rows
UNION ALL
SELECT 12 AS position, 'base_passenger_fare' AS column_name, 'double' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT ("base_passenger_fare" IS NULL OR isnan("base_passenger_fare"))) AS non_missing, COUNT(*) FILTER (WHERE "base_passenger_fare" IS NULL OR isnan("base_passenger_fare")) AS missing FROM month_rows
UNION ALL
SELECT 13 AS position, 'tolls' AS column_name, 'double' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT ("tolls" IS NULL OR isnan("tolls"))) AS non_missing, COUNT(*) FILTER (WHERE "tolls" IS NULL OR isnan("tolls")) AS missing FROM month_rows
UNION ALL
SELECT 14 AS position, 'bcf' AS column_name, 'double' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT ("bcf" IS NULL OR isnan("bcf"))) AS non_missing, COUNT(*) FILTER (WHERE "bcf" IS NULL OR isnan("bcf")) AS missing FROM month_rows
UNION ALL
SELECT 15 AS position, 'sales_tax' AS column_name, 'double' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT ("sales_tax" IS NULL OR isnan("sales_tax"))) AS non_missing, COUNT(*) FILTER (WHERE "sales_tax" IS NULL OR isnan("sales_tax")) AS missing FROM month_rows
UNION ALL
SELECT 16 AS position, 'congestion_surcharge' AS column_name, 'double' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT ("congestion_surcharge" IS NULL OR isnan("congestion_surcharge"))) AS non_missing, COUNT(*) FILTER (WHERE "congestion_surcharge" IS NULL OR isnan("congestion_surcharge")) AS missing FROM month_rows
UNION ALL
SELECT 17 AS position, 'airport_fee' AS column_name, 'double' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT ("airport_fee" IS NULL OR isnan("airport_fee"))) AS non_missing, COUNT(*) FILTER (WHERE "airport_fee" IS NULL OR isnan("airport_fee")) AS missing FROM month_rows
UNION ALL
SELECT 18 AS position, 'tips' AS column_name, 'double' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT ("tips" IS NULL OR isnan("tips"))) AS non_missing, COUNT(*) FILTER (WHERE "tips" IS NULL OR isnan("tips")) AS missing FROM month_rows
UNION ALL
SELECT 19 AS position, 'driver_pay' AS column_name, 'double' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT ("driver_pay" IS NULL OR isnan("driver_pay"))) AS non_missing, COUNT(*) FILTER (WHERE "driver_pay" IS NULL OR isnan("driver_pay")) AS missing FROM month_rows
UNION ALL
SELECT 20 AS position, 'shared_request_flag' AS column_name, 'string' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT ("shared_request_flag" IS NULL)) AS non_missing, COUNT(*) FILTER (WHERE "shared_request_flag" IS NULL) AS missing FROM month_rows
UNION ALL
SELECT 21 AS position, 'shared_match_flag' AS column_name, 'string' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT ("shared_match_flag" IS NULL)) AS non_missing, COUNT(*) FILTER (WHERE "shared_match_flag" IS NULL) AS missing FROM month_rows
UNION ALL
SELECT 22 AS position, 'access_a_ride_flag' AS column_name, 'string' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT ("access_a_ride_flag" IS NULL)) AS non_missing, COUNT(*) FILTER (WHERE "access_a_ride_flag" IS NULL) AS missing FROM month_rows
UNION ALL
SELECT 23 AS position, 'wav_request_flag' AS column_name, 'string' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT ("wav_request_flag" IS NULL)) AS non_missing, COUNT(*) FILTER (WHERE "wav_request_flag" IS NULL) AS missing FROM month_rows
UNION ALL
SELECT 24 AS position, 'wav_match_flag' AS column_name, 'string' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT ("wav_match_flag" IS NULL)) AS non_missing, COUNT(*) FILTER (WHERE "wav_match_flag" IS NULL) AS missing FROM month_rows
UNION ALL
SELECT 25 AS position, 'source_file' AS column_name, 'string' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT ("source_file" IS NULL)) AS non_missing, COUNT(*) FILTER (WHERE "source_file" IS NULL) AS missing FROM month_rows
UNION ALL
SELECT 26 AS position, 'landed_at' AS column_name, 'timestamp_ntz' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT ("landed_at" IS NULL)) AS non_missing, COUNT(*) FILTER (WHERE "landed_at" IS NULL) AS missing FROM month_rows
