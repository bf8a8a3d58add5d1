SELECT pickup_zone, avg(trunc(distance_km)) AS avg_whole_km, avg(distance_km) AS avg_km
FROM clean_trips
GROUP BY ALL
