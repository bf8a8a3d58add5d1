SELECT pickup_zone, count(*) AS trips, avg(trip_duration) AS avg_duration, avg(distance_km) AS avg_km,
       avg(trunc(distance_km)) AS avg_whole_km
FROM feed_clean
GROUP BY ALL
