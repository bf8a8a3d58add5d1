WITH starts AS (
    SELECT from_x AS cell_x, from_y AS cell_y, count(*) AS trips FROM clean_trips GROUP BY ALL
), stops AS (
    SELECT to_x AS cell_x, to_y AS cell_y, count(*) AS trips FROM clean_trips GROUP BY ALL
), peaks AS (
    SELECT from_x AS cell_x, from_y AS cell_y, hour AS peak_hour
    FROM clean_trips
    WHERE hour IS NOT NULL
    GROUP BY from_x, from_y, hour
    QUALIFY row_number() OVER (PARTITION BY from_x, from_y ORDER BY count(*) DESC, hour) = 1
)
SELECT cell_x, cell_y, coalesce(starts.trips, 0) AS pickups, coalesce(stops.trips, 0) AS dropoffs, peak_hour
FROM starts LEFT JOIN peaks USING (cell_x, cell_y) FULL JOIN stops USING (cell_x, cell_y)
