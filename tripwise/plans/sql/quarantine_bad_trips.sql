SELECT * FROM (
  SELECT l.* EXCLUDE (source_month),
         CASE WHEN request_datetime IS NULL OR on_scene_datetime IS NULL OR pickup_datetime IS NULL
                   OR dropoff_datetime IS NULL THEN 'missing_timestamp'
              WHEN trip_miles IS NULL OR isnan(trip_miles) OR trip_miles > 15e0 THEN 'bad_miles'
              WHEN pu.borough IS NULL THEN 'unknown_pickup'
              WHEN dz.borough IS NULL THEN 'unknown_dropoff' END AS reject_reason
  FROM landing_m AS l
  LEFT JOIN zmap AS pu ON l.PULocationID = pu.location_id
  LEFT JOIN zmap AS dz ON l.DOLocationID = dz.location_id
) AS q WHERE reject_reason IS NOT NULL
