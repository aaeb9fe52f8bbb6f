-- Rows of each trip table with any missing value.
SELECT 'fhv_trips' AS table_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE ("hvfhs_license_num" IS NULL) OR ("dispatching_base_num" IS NULL) OR ("originating_base_num" IS NULL) OR ("request_datetime" IS NULL) OR ("on_scene_datetime" IS NULL) OR ("pickup_datetime" IS NULL) OR ("dropoff_datetime" IS NULL) OR ("PULocationID" IS NULL) OR ("DOLocationID" IS NULL) OR ("trip_miles" IS NULL OR isnan("trip_miles")) OR ("trip_time" IS NULL) OR ("base_passenger_fare" IS NULL OR isnan("base_passenger_fare")) OR ("tolls" IS NULL OR isnan("tolls")) OR ("bcf" IS NULL OR isnan("bcf")) OR ("sales_tax" IS NULL OR isnan("sales_tax")) OR ("congestion_surcharge" IS NULL OR isnan("congestion_surcharge")) OR ("airport_fee" IS NULL OR isnan("airport_fee")) OR ("tips" IS NULL OR isnan("tips")) OR ("driver_pay" IS NULL OR isnan("driver_pay")) OR ("shared_request_flag" IS NULL) OR ("shared_match_flag" IS NULL) OR ("access_a_ride_flag" IS NULL) OR ("wav_request_flag" IS NULL) OR ("wav_match_flag" IS NULL) OR ("source_file" IS NULL) OR ("landed_at" IS NULL)) AS rows_with_missing FROM fhv_trips
UNION ALL
SELECT 'fhv_trips_legacy' AS table_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE ("hvfhs_license_num" IS NULL) OR ("dispatching_base_num" IS NULL) OR ("pickup_datetime" IS NULL) OR ("dropoff_datetime" IS NULL) OR ("PULocationID" IS NULL) OR ("DOLocationID" IS NULL) OR ("originating_base_num" IS NULL) OR ("request_datetime" IS NULL) OR ("on_scene_datetime" IS NULL) OR ("trip_miles" IS NULL OR isnan("trip_miles")) OR ("trip_time" IS NULL) OR ("base_passenger_fare" IS NULL OR isnan("base_passenger_fare")) OR ("tolls" IS NULL OR isnan("tolls")) OR ("bcf" IS NULL OR isnan("bcf")) OR ("sales_tax" IS NULL OR isnan("sales_tax")) OR ("congestion_surcharge" IS NULL OR isnan("congestion_surcharge")) OR ("airport_fee" IS NULL OR isnan("airport_fee")) OR ("tips" IS NULL OR isnan("tips")) OR ("driver_pay" IS NULL OR isnan("driver_pay")) OR ("shared_request_flag" IS NULL) OR ("shared_match_flag" IS NULL) OR ("access_a_ride_flag" IS NULL) OR ("wav_request_flag" IS NULL) OR ("wav_match_flag" IS NULL) OR ("source_file" IS NULL) OR ("landed_at" IS NULL)) AS rows_with_missing FROM fhv_trips_legacy
