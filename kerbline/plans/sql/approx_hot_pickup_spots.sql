SELECT spot_x, spot_y, count(*) AS pickups, (sum(count(*)) OVER ())::BIGINT AS total_trips
FROM clean_trips
GROUP BY spot_x, spot_y
QUALIFY pickups * 2000 >= total_trips
