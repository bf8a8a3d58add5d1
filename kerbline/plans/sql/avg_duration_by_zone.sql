SELECT pickup_zone, avg(trip_duration) AS avg_duration
FROM clean_trips
GROUP BY ALL
