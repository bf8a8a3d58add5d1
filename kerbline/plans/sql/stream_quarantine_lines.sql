WITH checked AS (
    SELECT line_id, line,
           CASE WHEN fields[2] IS NOT NULL AND vendor_id IS NULL THEN 'vendor_id'
                WHEN fields[3] IS NOT NULL AND pickup_datetime IS NULL THEN 'pickup_datetime'
                WHEN fields[4] IS NOT NULL AND dropoff_datetime IS NULL THEN 'dropoff_datetime'
                WHEN fields[5] IS NOT NULL AND passenger_count IS NULL THEN 'passenger_count'
                WHEN fields[6] IS NOT NULL AND pickup_longitude IS NULL THEN 'pickup_longitude'
                WHEN fields[7] IS NOT NULL AND pickup_latitude IS NULL THEN 'pickup_latitude'
                WHEN fields[8] IS NOT NULL AND dropoff_longitude IS NULL THEN 'dropoff_longitude'
                WHEN fields[9] IS NOT NULL AND dropoff_latitude IS NULL THEN 'dropoff_latitude'
                WHEN fields[11] IS NOT NULL AND trip_duration IS NULL THEN 'trip_duration'
           END AS unreadable,
           CASE WHEN trim(line, ' ') = '' THEN 'blank'
                WHEN line = 'id,vendor_id,pickup_datetime,dropoff_datetime,passenger_count,pickup_longitude,'
                         || 'pickup_latitude,dropoff_longitude,dropoff_latitude,store_and_fwd_flag,trip_duration'
                     THEN 'header'
                WHEN len(fields) <> 11 THEN 'field_count'
                WHEN unreadable IS NOT NULL THEN 'bad_value'
           END AS reason
    FROM feed_trips
)
SELECT line_id, line, reason, CASE WHEN reason = 'bad_value' THEN unreadable END AS bad_column
FROM checked
WHERE reason IS NOT NULL
