WITH rides AS (
    SELECT * FROM clean_trips WHERE id IS NOT NULL AND pickup_datetime IS NOT NULL
)
SELECT hour, count(*) AS trips, count(*) FILTER (partners > 0) AS poolable, max(partners) AS max_partners
FROM (
    SELECT hour, (
        SELECT count(*) FROM rides b
        WHERE b.from_x = a.from_x AND b.from_y = a.from_y AND b.to_x = a.to_x AND b.to_y = a.to_y
          AND b.id <> a.id AND abs(epoch(b.pickup_datetime - a.pickup_datetime)) <= 300
    ) AS partners
    FROM rides a
)
GROUP BY ALL
