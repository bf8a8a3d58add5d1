SELECT pickup_zone
FROM clean_trips
GROUP BY pickup_zone
ORDER BY avg(trunc(distance_km)) DESC, pickup_zone
LIMIT 1
