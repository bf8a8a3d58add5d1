SELECT pickup_date::TIMESTAMP AS window_start, (pickup_date + 1)::TIMESTAMP AS window_end, count(*) AS trips
FROM clean_trips
WHERE pickup_datetime IS NOT NULL
GROUP BY ALL
