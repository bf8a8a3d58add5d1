SELECT id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, pickup_longitude, pickup_latitude,
       dropoff_longitude, dropoff_latitude, store_and_fwd_flag, trip_duration
FROM measured_trips
WHERE pickup_inside AND dropoff_inside
