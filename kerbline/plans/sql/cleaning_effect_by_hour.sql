SELECT hour, count(*) AS raw_trips,
       count(*) FILTER (in_box) AS box_trips,
       count(*) FILTER (in_box AND distance_km > 0) AS clean_trips,
       count(*) FILTER (in_box AND group_ride AND distance_km >= 1) AS batch_long,
       count(*) FILTER (group_ride AND exact_km >= 1) AS stream_long
FROM (
    SELECT *, pickup_inside AND dropoff_inside AS in_box, trip_duration >= 600 AND passenger_count > 2 AS group_ride
    FROM measured_trips
)
GROUP BY ALL
