-- Cut each trip wherever it crosses a grid line, and give each piece to the cell that holds its middle.
WITH lines AS (
    SELECT row_number() OVER () AS trip, *,
           pickup_longitude * 200 AS x, dropoff_longitude * 200 - pickup_longitude * 200 AS dx,
           pickup_latitude * 200 AS y, dropoff_latitude * 200 - pickup_latitude * 200 AS dy
    FROM clean_trips
    WHERE trip_duration BETWEEN 1 AND 10800
), cuts AS (
    SELECT *, unnest([0e0, 1e0]
                     || [(edge - x) / dx FOR edge IN generate_series(least(from_x, to_x) + 1, greatest(from_x, to_x))]
                     || [(edge - y) / dy FOR edge IN generate_series(least(from_y, to_y) + 1, greatest(from_y, to_y))]) AS cut
    FROM lines
), pieces AS (
    SELECT *, lead(cut) OVER (PARTITION BY trip ORDER BY cut) - cut AS part,
           floor(x + (cut + part / 2) * dx)::INTEGER AS cell_x, floor(y + (cut + part / 2) * dy)::INTEGER AS cell_y
    FROM cuts
)
SELECT cell_x, cell_y, sum(part * distance_km) AS total_km,
       sum(if((cell_x, cell_y) IN ((from_x, from_y), (to_x, to_y)), 0, part * distance_km)) AS through_km,
       3600 * total_km / sum(part * trip_duration) AS speed_kmh
FROM pieces
GROUP BY cell_x, cell_y
HAVING total_km > 0.0001
