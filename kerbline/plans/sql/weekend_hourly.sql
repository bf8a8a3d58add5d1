SELECT day_of_week, hour, count(*) AS trips
FROM clean_trips
WHERE day_of_week IN (1, 7)
GROUP BY ALL
ORDER BY day_of_week, hour
