WITH RECURSIVE located AS (
    SELECT pickup_longitude AS x, pickup_latitude AS y, '' AS path,
           -74.255536e0 AS west, -73.701435e0 AS east, 40.542743e0 AS south, 40.915263e0 AS north
    FROM clean_trips
    UNION ALL
    SELECT x, y, path || (if(y > mid_y, 1, 3) + if(x > mid_x, 0, 1)),
           if(x > mid_x, mid_x, west), if(x > mid_x, east, mid_x), if(y > mid_y, mid_y, south), if(y > mid_y, north, mid_y)
    FROM (SELECT *, west + (east - west) / 2 AS mid_x, south + (north - south) / 2 AS mid_y FROM located)
    WHERE length(path) < 12
), areas AS (
    SELECT path, length(path)::INTEGER AS depth, west AS min_longitude, east AS max_longitude,
           south AS min_latitude, north AS max_latitude, count(*) AS trips
    FROM located
    GROUP BY ALL
), cut AS (
    SELECT path FROM areas WHERE depth = 0 OR (depth < 12 AND trips * 100 > (SELECT count(*) FROM clean_trips))
)
SELECT * FROM areas
WHERE path NOT IN (FROM cut) AND left(path, depth - 1) IN (FROM cut)
