SELECT id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, pickup_longitude, pickup_latitude,
       dropoff_longitude, dropoff_latitude, store_and_fwd_flag, trip_duration,
       day_of_month, month, pickup_zone, dropoff_zone, distance_km, hour, day_of_year, day_of_week
FROM clean_trips
