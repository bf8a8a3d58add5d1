WITH paces AS (
    SELECT vendor_id, hour, sum(trip_duration) / fsum(distance_km) AS pace
    FROM clean_trips
    WHERE distance_km >= 1 AND trip_duration BETWEEN 1 AND 10800
    GROUP BY ALL
)
SELECT line_id, id, distance_km, trip_duration, distance_km * pace AS expected_duration
FROM feed_clean JOIN paces USING (vendor_id, hour)
WHERE distance_km >= 1 AND trip_duration > 2 * expected_duration
