SELECT id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, pickup_longitude, pickup_latitude,
       dropoff_longitude, dropoff_latitude, store_and_fwd_flag, trip_duration,
       exact_km AS distance_km, hour, day_of_year
FROM feed_measured
WHERE exact_km >= 1 AND trip_duration >= 600 AND passenger_count > 2
