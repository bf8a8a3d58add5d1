-- Each line's fields as trip columns. What is no value of its type is null.
SELECT *,
       fields[1] AS id,
       try_cast(regexp_extract(fields[2], '^-?\d+$') AS INTEGER) AS vendor_id,
       try_strptime(regexp_extract(fields[3], '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S') AS pickup_datetime,
       try_strptime(regexp_extract(fields[4], '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S') AS dropoff_datetime,
       try_cast(regexp_extract(fields[5], '^-?\d+$') AS INTEGER) AS passenger_count,
       try_cast(fields[6] AS DOUBLE) AS pickup_longitude,
       try_cast(fields[7] AS DOUBLE) AS pickup_latitude,
       try_cast(fields[8] AS DOUBLE) AS dropoff_longitude,
       try_cast(fields[9] AS DOUBLE) AS dropoff_latitude,
       fields[10] AS store_and_fwd_flag,
       try_cast(regexp_extract(fields[11], '^-?\d+$') AS INTEGER) AS trip_duration
FROM {input}
