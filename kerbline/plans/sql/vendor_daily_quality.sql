SELECT vendor_id, pickup_datetime::DATE AS pickup_date, count(*) AS records,
       count(*) FILTER (id IS NULL OR vendor_id IS NULL OR pickup_datetime IS NULL OR dropoff_datetime IS NULL
                        OR passenger_count IS NULL OR pickup_longitude IS NULL OR pickup_latitude IS NULL
                        OR dropoff_longitude IS NULL OR dropoff_latitude IS NULL OR store_and_fwd_flag IS NULL
                        OR trip_duration IS NULL) AS incomplete,
       count(*) FILTER (trip_duration <= 0) AS no_duration,
       count(*) FILTER (trip_duration <> epoch(dropoff_datetime - pickup_datetime)) AS duration_mismatch,
       count(*) FILTER (passenger_count <= 0) AS no_passengers,
       count(*) FILTER (trim(store_and_fwd_flag, ' ') IN ('Y', 'y')) AS forwarded,
       count(id) - count(DISTINCT id) AS repeated_ids
FROM taxi_trips
GROUP BY ALL
