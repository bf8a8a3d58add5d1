SELECT TIMESTAMP '1970-01-01' + to_hours(hour) AS window_start,
       TIMESTAMP '1970-01-01' + to_hours(hour + 1) AS window_end,
       count(*) AS trips
FROM clean_trips
WHERE pickup_datetime IS NOT NULL
GROUP BY ALL
