SELECT vendor_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) FILTER (received_at <= window_start + INTERVAL 3 HOURS) AS on_time_trips,
       count(*) FILTER (received_at > window_start + INTERVAL 3 HOURS) AS late_trips
FROM (SELECT *, date_trunc('hour', pickup_datetime) AS window_start FROM feed_trips)
WHERE window_start IS NOT NULL
GROUP BY ALL
