SELECT pickup_zone
FROM clean_trips
GROUP BY pickup_zone
ORDER BY avg(trip_duration) DESC NULLS LAST, pickup_zone
LIMIT 1
