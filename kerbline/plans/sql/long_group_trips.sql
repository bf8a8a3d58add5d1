SELECT distance_km, trip_duration, passenger_count
FROM clean_trips
WHERE distance_km >= 1 AND trip_duration >= 600 AND passenger_count > 2
