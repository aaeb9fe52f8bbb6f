-- Shared definitions for the reference queries: landing rows of both layouts in the current
-- layout, the resolved zone map, cleaned, trusted and labelled rows. DuckDB dialect.
WITH landing AS (
  SELECT hvfhs_license_num, dispatching_base_num, originating_base_num,
         request_datetime, on_scene_datetime, pickup_datetime, dropoff_datetime,
         CAST(PULocationID AS BIGINT) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID,
         trip_miles, trip_time, base_passenger_fare, tolls, bcf, sales_tax, congestion_surcharge,
         CAST(airport_fee AS DOUBLE) AS airport_fee, tips, driver_pay,
         shared_request_flag, shared_match_flag, access_a_ride_flag, wav_request_flag, wav_match_flag,
         source_file, landed_at
  FROM fhv_trips
  UNION ALL
  SELECT hvfhs_license_num, dispatching_base_num, originating_base_num,
         request_datetime, on_scene_datetime, pickup_datetime, dropoff_datetime,
         CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT),
         trip_miles, trip_time, base_passenger_fare, tolls, bcf, sales_tax, congestion_surcharge,
         CAST(airport_fee AS DOUBLE), tips, driver_pay,
         shared_request_flag, shared_match_flag, access_a_ride_flag, wav_request_flag, wav_match_flag,
         source_file, landed_at
  FROM fhv_trips_legacy
), landing_m AS (
  SELECT *, NULLIF(regexp_extract(source_file, '(\d{4}-\d{2})', 1), '') AS source_month FROM landing
), zmap AS (
  SELECT location_id, arg_min(borough, prio) AS borough
  FROM (
    SELECT borough,
           CASE borough WHEN 'Bronx' THEN 1 WHEN 'Brooklyn' THEN 2 WHEN 'Queens' THEN 3
                        WHEN 'Manhattan' THEN 4 WHEN 'Staten Island' THEN 5 END AS prio,
           unnest(location_ids) AS location_id
    FROM borough_zones
    WHERE borough IN ('Bronx', 'Brooklyn', 'Queens', 'Manhattan', 'Staten Island')
  ) AS z
  WHERE location_id IS NOT NULL
  GROUP BY location_id
), cleaned AS (
  SELECT * REPLACE (CAST(trip_time AS DOUBLE) / 60e0 AS trip_time)
  FROM landing_m
  WHERE request_datetime IS NOT NULL AND on_scene_datetime IS NOT NULL
    AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
    AND trip_miles <= 15e0
), trusted AS (
  SELECT c.trip_miles, c.trip_time, c.base_passenger_fare, c.tips, c.driver_pay, c.shared_match_flag,
         c.source_file, c.landed_at,
         CASE WHEN c.congestion_surcharge > 0 THEN 'Y' ELSE 'N' END AS congestion_surcharge_flag,
         CASE WHEN c.tolls > 0 THEN 'Y' ELSE 'N' END AS tolls_flag,
         CASE WHEN c.airport_fee > 0 THEN 'Y' ELSE 'N' END AS airport_fee_flag,
         CASE c.hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber'
              WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft' ELSE 'N/A' END AS hvfhs_company,
         pu.borough AS PULocationBorough, dz.borough AS DOLocationBorough,
         CAST(dayofmonth(c.request_datetime) AS INTEGER) AS day_of_month,
         CASE WHEN isodow(c.request_datetime) BETWEEN 1 AND 5 THEN 'Weekday' ELSE 'Weekend' END AS day_type,
         CAST(month(c.request_datetime) AS INTEGER) AS month,
         CAST(year(c.request_datetime) AS INTEGER) AS year,
         CAST(hour(c.request_datetime) AS INTEGER) AS request_hour,
         CAST(floor(epoch_us(c.on_scene_datetime) / 1e6) - floor(epoch_us(c.request_datetime) / 1e6) AS DOUBLE)
           / 60e0 AS wait_minutes,
         c.source_month, c AS trip
  FROM cleaned AS c
  JOIN zmap AS pu ON c.PULocationID = pu.location_id
  JOIN zmap AS dz ON c.DOLocationID = dz.location_id
), labelled_all AS (
  SELECT *, base_passenger_fare * 2e-1 AS label20,
         CASE WHEN tips >= base_passenger_fare * 2e-1 THEN 1e0 ELSE 0e0 END AS label
  FROM trusted
), labelled AS (
  SELECT * FROM labelled_all WHERE source_month LIKE '2020-%'
), stand_in AS (
  SELECT *, (5 + request_hour + CASE WHEN congestion_surcharge_flag = 'Y' THEN 25 ELSE 0 END
               + CASE WHEN airport_fee_flag = 'Y' THEN 35 ELSE 0 END) / 1e2 AS score
  FROM labelled
), scored AS (
  SELECT *, CASE WHEN score > 5e-1 THEN 1e0 ELSE 0e0 END AS prediction FROM stand_in
)
