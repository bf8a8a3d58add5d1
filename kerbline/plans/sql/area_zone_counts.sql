SELECT box_id,
       CASE WHEN pickup_latitude > min_latitude + (max_latitude - min_latitude) / 2 THEN 1 ELSE 3 END
       + CASE WHEN pickup_longitude > min_longitude + (max_longitude - min_longitude) / 2 THEN 0 ELSE 1 END AS pickup_zone,
       count(*) AS trips, avg(distance_km) AS avg_km, avg(trip_duration) AS avg_duration
FROM measured_trips
JOIN area_boxes
  ON pickup_longitude BETWEEN min_longitude AND max_longitude AND pickup_latitude BETWEEN min_latitude AND max_latitude
 AND dropoff_longitude BETWEEN min_longitude AND max_longitude AND dropoff_latitude BETWEEN min_latitude AND max_latitude
WHERE distance_km > 0
  AND isfinite(min_longitude) AND isfinite(max_longitude) AND isfinite(min_latitude) AND isfinite(max_latitude)
GROUP BY 1, 2
