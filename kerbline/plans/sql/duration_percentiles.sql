SELECT pickup_zone, dropoff_zone, trips,
       durations[(50 * trips + 99) // 100] AS p50,
       durations[(90 * trips + 99) // 100] AS p90,
       durations[(99 * trips + 99) // 100] AS p99
FROM (
    SELECT pickup_zone, dropoff_zone, count(*) AS trips, list(trip_duration ORDER BY trip_duration) AS durations
    FROM clean_trips
    WHERE trip_duration IS NOT NULL
    GROUP BY ALL
)
