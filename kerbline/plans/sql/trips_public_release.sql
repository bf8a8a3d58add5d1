-- Every trip at each level that it reaches, with the size of its group there.
WITH RECURSIVE offered AS (
    SELECT -1 AS level, 0::BIGINT AS size, [0e0] AS place, distance_km, trip_duration,
           [epoch(pickup_datetime) / 3600, pickup_longitude * 200, pickup_latitude * 200,
            dropoff_longitude * 200, dropoff_latitude * 200] AS exact
    FROM (SELECT DISTINCT * FROM clean_trips WHERE pickup_datetime IS NOT NULL)
    UNION ALL
    SELECT level + 1, count(*) OVER (PARTITION BY coarse), coarse, distance_km, trip_duration, exact
    FROM (SELECT *, [floor(value / 2 ** (level + 1)) FOR value IN exact] AS coarse FROM offered WHERE size < 5 AND level < 6)
)
SELECT level, TIMESTAMP '1970-01-01' + to_hours((place[1] * 2 ** level)::BIGINT) AS period_start,
       place[2]::INTEGER AS from_x, place[3]::INTEGER AS from_y, place[4]::INTEGER AS to_x, place[5]::INTEGER AS to_y,
       count(*) AS trips, avg(distance_km) AS avg_km, avg(trip_duration) AS avg_duration
FROM offered
WHERE size >= 5
GROUP BY level, place
