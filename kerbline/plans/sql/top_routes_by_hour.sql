SELECT hour,
       (row_number() OVER (PARTITION BY hour ORDER BY count(*) DESC, from_x, from_y, to_x, to_y))::INTEGER AS place,
       from_x, from_y, to_x, to_y, count(*) AS trips, avg(trip_duration) AS avg_duration
FROM clean_trips
WHERE hour IS NOT NULL
GROUP BY hour, from_x, from_y, to_x, to_y
QUALIFY place <= 10
