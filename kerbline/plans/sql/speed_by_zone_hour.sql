SELECT pickup_zone, hour, count(*) AS trips, 3600 * sum(distance_km) / sum(trip_duration) AS speed_kmh,
       speed_kmh / max(speed_kmh) OVER (PARTITION BY pickup_zone) AS relative_speed
FROM clean_trips
WHERE pickup_datetime IS NOT NULL AND trip_duration BETWEEN 1 AND 10800
GROUP BY pickup_zone, hour
