SELECT pickup_zone, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS trips
FROM (
    SELECT pickup_zone,
           time_bucket(INTERVAL 15 MINUTES, pickup_datetime) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM feed_clean
    WHERE pickup_datetime IS NOT NULL
)
GROUP BY ALL
