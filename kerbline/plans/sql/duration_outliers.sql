WITH bands AS (
    SELECT trunc(distance_km) AS band,
           list(trip_duration ORDER BY trip_duration)[(count(*) + 3) // 4] AS q1,
           list(trip_duration ORDER BY trip_duration)[(3 * count(*) + 3) // 4] AS q3
    FROM clean_trips
    WHERE trip_duration IS NOT NULL
    GROUP BY band
)
SELECT id, pickup_datetime, distance_km, trip_duration, q1, q3,
       CASE WHEN trip_duration > q3 + 3 * (q3::BIGINT - q1) THEN 'slow'
            WHEN trip_duration < q1 - 3 * (q3::BIGINT - q1) THEN 'fast'
       END AS side
FROM clean_trips JOIN bands ON band = trunc(distance_km)
WHERE side IS NOT NULL
