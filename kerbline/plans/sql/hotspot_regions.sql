WITH RECURSIVE busy AS (
    SELECT spot_x, spot_y, count(*) AS pickups
    FROM clean_trips
    GROUP BY spot_x, spot_y
    QUALIFY pickups >= avg(count(*)) OVER ()
), touching AS (
    SELECT a.spot_x, a.spot_y, b.spot_x AS next_x, b.spot_y AS next_y
    FROM busy a JOIN busy b ON abs(a.spot_x - b.spot_x) <= 1 AND abs(a.spot_y - b.spot_y) <= 1
), reached AS (
    -- A region's first spot has no earlier neighbour, so it is enough to walk from such spots.
    SELECT spot_x, spot_y, [spot_x, spot_y] AS origin
    FROM touching GROUP BY spot_x, spot_y HAVING min([next_x, next_y]) = [spot_x, spot_y]
    UNION
    SELECT next_x, next_y, origin FROM reached JOIN touching USING (spot_x, spot_y)
)
SELECT spot_x, spot_y, pickups, origin[1] AS region_x, origin[2] AS region_y,
       count(*) OVER region AS region_spots, (sum(pickups) OVER region)::BIGINT AS region_pickups
FROM busy JOIN (SELECT spot_x, spot_y, min(origin) AS origin FROM reached GROUP BY ALL) USING (spot_x, spot_y)
WINDOW region AS (PARTITION BY origin)
