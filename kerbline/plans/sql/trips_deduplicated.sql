SELECT *, CASE WHEN id IS NOT NULL THEN count(*) OVER (PARTITION BY id) END AS versions
FROM (SELECT *, count(*) AS copies FROM taxi_trips GROUP BY ALL)
