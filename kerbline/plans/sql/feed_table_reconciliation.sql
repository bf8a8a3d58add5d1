WITH delivered AS (
    SELECT id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, pickup_longitude, pickup_latitude,
           dropoff_longitude, dropoff_latitude, store_and_fwd_flag, trip_duration
    FROM feed_trips
), unmatched AS (
    (FROM taxi_trips EXCEPT FROM delivered) UNION ALL (FROM delivered EXCEPT FROM taxi_trips)
)
SELECT id, coalesce(t.records, 0) AS table_rows, coalesce(f.records, 0) AS feed_lines,
       CASE WHEN f.records IS NULL THEN 'table_only'
            WHEN t.records IS NULL THEN 'feed_only'
            WHEN id IN (SELECT id FROM unmatched) THEN 'different'
            ELSE 'same'
       END AS status
FROM (SELECT id, count(*) AS records FROM taxi_trips GROUP BY id) t
FULL JOIN (SELECT id, count(*) AS records FROM delivered GROUP BY id) f USING (id)
WHERE id IS NOT NULL
