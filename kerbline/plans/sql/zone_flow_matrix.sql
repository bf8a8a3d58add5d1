SELECT pickup_zone, dropoff_zone, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_zone) AS share,
       avg(distance_km) AS avg_km, avg(trip_duration) AS avg_duration
FROM clean_trips
GROUP BY pickup_zone, dropoff_zone
