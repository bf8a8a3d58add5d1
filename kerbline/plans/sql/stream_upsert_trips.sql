WITH winners AS (
    SELECT id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, pickup_longitude, pickup_latitude,
           dropoff_longitude, dropoff_latitude, store_and_fwd_flag, trip_duration
    FROM feed_trips
    WHERE id IS NOT NULL AND pickup_datetime IS NOT NULL AND trip_duration IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, line_id DESC) = 1
)
SELECT *, CASE WHEN id IN (SELECT id FROM taxi_trips) THEN 'updated' ELSE 'inserted' END AS status FROM winners
UNION ALL
SELECT *, 'kept' FROM taxi_trips ANTI JOIN winners USING (id)
