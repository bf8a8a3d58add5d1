WITH slots AS (
    SELECT pickup_zone::INTEGER AS pickup_zone, pickup_date + to_hours(hour) AS hour_start,
           count(pickup_datetime) AS trips
    FROM (SELECT DISTINCT pickup_date FROM clean_trips WHERE pickup_date IS NOT NULL)
    CROSS JOIN range(1, 5) zones (pickup_zone)
    CROSS JOIN range(24) hours (hour)
    LEFT JOIN clean_trips USING (pickup_date, pickup_zone, hour)
    GROUP BY ALL
)
SELECT pickup_zone, hour_start, trips, avg(trips) OVER peers AS expected,
       (trips - avg(trips) OVER peers) / nullif(stddev_pop(trips) OVER peers, 0) AS z_score
FROM slots
WINDOW peers AS (PARTITION BY pickup_zone, dayofweek(hour_start), hour(hour_start))
QUALIFY abs(z_score) > 2.9
