SELECT id, pickup_zone, dropoff_zone, distance_km
FROM measured_trips
