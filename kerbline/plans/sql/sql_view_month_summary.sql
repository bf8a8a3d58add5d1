SELECT month, dropoff_zone, count(*) AS trips, count(trip_duration) AS timed_trips,
       avg(trunc(distance_km)) AS avg_whole_km
FROM clean_trips
GROUP BY ALL
