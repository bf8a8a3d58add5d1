SELECT id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, pickup_longitude, pickup_latitude,
       dropoff_longitude, dropoff_latitude, store_and_fwd_flag, trip_duration,
       CASE WHEN pickup_longitude IS NULL OR pickup_latitude IS NULL
                 OR dropoff_longitude IS NULL OR dropoff_latitude IS NULL THEN 'missing_coordinate'
            WHEN NOT pickup_inside THEN 'pickup_outside'
            WHEN NOT dropoff_inside THEN 'dropoff_outside'
            WHEN distance_km = 0 THEN 'zero_distance'
       END AS reason
FROM measured_trips
WHERE reason IS NOT NULL
