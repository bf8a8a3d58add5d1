-- The trips that moved within the city, with their grid cells and pickup spot.
SELECT *,
       try_cast(floor(pickup_longitude * 200) AS INTEGER) AS from_x,
       try_cast(floor(pickup_latitude * 200) AS INTEGER) AS from_y,
       try_cast(floor(dropoff_longitude * 200) AS INTEGER) AS to_x,
       try_cast(floor(dropoff_latitude * 200) AS INTEGER) AS to_y,
       try_cast(floor(pickup_longitude * 1000) AS INTEGER) AS spot_x,
       try_cast(floor(pickup_latitude * 1000) AS INTEGER) AS spot_y
FROM {input}
WHERE pickup_inside AND dropoff_inside AND distance_km > 0
