SELECT hour, count(*) AS trips
FROM clean_trips
GROUP BY ALL
