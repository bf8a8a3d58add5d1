WITH gaps AS (
    SELECT from_x, from_y, pickup_datetime,
           pickup_datetime - lag(pickup_datetime) OVER (PARTITION BY from_x, from_y ORDER BY pickup_datetime) AS gap
    FROM feed_clean
    WHERE pickup_datetime IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (epoch(gap) > 900) OVER (PARTITION BY from_x, from_y ORDER BY pickup_datetime) AS spell
    FROM gaps
)
SELECT from_x AS cell_x, from_y AS cell_y, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
       count(*) AS trips
FROM numbered
GROUP BY from_x, from_y, spell
