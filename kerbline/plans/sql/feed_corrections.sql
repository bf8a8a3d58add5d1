WITH versions AS (
    SELECT id, received_at, line_id, fields,
           [vendor_id::VARCHAR, pickup_datetime::VARCHAR, dropoff_datetime::VARCHAR, passenger_count::VARCHAR,
            pickup_longitude::VARCHAR, pickup_latitude::VARCHAR, dropoff_longitude::VARCHAR,
            dropoff_latitude::VARCHAR, store_and_fwd_flag, trip_duration::VARCHAR] AS record
    FROM feed_trips
), ids AS (
    SELECT first(record ORDER BY received_at, line_id) AS earliest, last(record ORDER BY received_at, line_id) AS latest
    FROM versions
    WHERE id IS NOT NULL AND len(fields) = 11 AND list_count(fields) = 1 + list_count(record)
    GROUP BY id
)
SELECT column_name, count(*) AS changed,
       count(*) FILTER (before IS NULL) AS filled_in, count(*) FILTER (after IS NULL) AS blanked
FROM (
    SELECT unnest(['vendor_id', 'pickup_datetime', 'dropoff_datetime', 'passenger_count', 'pickup_longitude',
                   'pickup_latitude', 'dropoff_longitude', 'dropoff_latitude', 'store_and_fwd_flag', 'trip_duration'])
               AS column_name,
           unnest(earliest) AS before, unnest(latest) AS after
    FROM ids
)
WHERE before IS DISTINCT FROM after
GROUP BY ALL
