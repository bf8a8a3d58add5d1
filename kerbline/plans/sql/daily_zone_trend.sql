WITH days AS (
    SELECT pickup_zone, pickup_date, count(*) AS trips FROM clean_trips GROUP BY ALL
)
SELECT d.pickup_zone, d.pickup_date, d.trips,
       sum(e.trips) FILTER (e.pickup_date > d.pickup_date - 7) / 7 AS mean_7d,
       coalesce(max(e.trips) FILTER (e.pickup_date = d.pickup_date - 7), 0) AS week_before,
       (d.trips - week_before) / nullif(week_before, 0) AS growth
FROM days d
JOIN days e ON e.pickup_zone = d.pickup_zone AND e.pickup_date BETWEEN d.pickup_date - 7 AND d.pickup_date
GROUP BY d.pickup_zone, d.pickup_date, d.trips
