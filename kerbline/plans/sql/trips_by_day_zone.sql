SELECT day_of_month, pickup_zone, count(*) AS trips
FROM clean_trips
GROUP BY ALL
ORDER BY day_of_month NULLS FIRST, pickup_zone
