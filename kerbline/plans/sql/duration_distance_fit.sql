SELECT pickup_zone, count(*) AS trips,
       CASE WHEN count(DISTINCT distance_km) > 1 THEN regr_intercept(trip_duration, distance_km) END AS base_seconds,
       CASE WHEN count(DISTINCT distance_km) > 1 THEN regr_slope(trip_duration, distance_km) END AS seconds_per_km,
       CASE WHEN count(DISTINCT distance_km) > 1 AND count(DISTINCT trip_duration) > 1
            THEN corr(trip_duration, distance_km) ** 2 END AS r2
FROM clean_trips
WHERE trip_duration BETWEEN 1 AND 10800
GROUP BY ALL
