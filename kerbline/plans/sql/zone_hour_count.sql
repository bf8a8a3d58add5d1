SELECT count(*) AS trips
FROM clean_trips
WHERE pickup_zone = 2 AND hour = 18
